"""Tests that sketches and samples stay within their error bounds, measured against exact counts."""

import pytest

from loadloom.plans import evaluation, profiling
from tests.results import QueryResult, of
from tests.support import TINY_LIMITS, with_limits


@pytest.fixture(params=["awkward_data", "medium_data"])
def result(request, spark, query):
    data_dir = request.getfixturevalue(request.param)
    with with_limits(spark, TINY_LIMITS if request.param == "awkward_data" else {}):
        return QueryResult(query(spark, data_dir).toArrow(), data_dir)


def assert_rank_error(result, values_sql, keys, quantiles, tolerance):
    for name, q in quantiles.items():
        ranks_sql = f"""(SELECT count(*) AS n, count(*) FILTER (x < {name}) AS below, count(*) FILTER (x > {name}) AS above
                     FROM ({values_sql}) JOIN result USING ({keys}) GROUP BY {keys})"""
        result.assert_all(
            f"below <= {q + tolerance} * n + 1 AND above <= {1 + tolerance - q} * n + 1",
            ranks_sql,
        )


@of(profiling.approx_box_stats)
def test_approximate_quartiles_have_rank_error_within_one_percent(result):
    values = "SELECT zone_id, hour(ts)::INT AS hour, mw AS x FROM usable"
    result.assert_same(
        "SELECT zone_id, hour, n_values, min_mw, max_mw FROM result",
        f"SELECT zone_id, hour, count(*) AS n_values, min(x) AS min_mw, max(x) AS max_mw FROM ({values}) GROUP BY ALL",
    )
    result.assert_all("min_mw <= q1 AND q1 <= q2 AND q2 <= q3 AND q3 <= max_mw")
    assert_rank_error(
        result, values, "zone_id, hour", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, 0.01
    )


@of(evaluation.approx_error_quantiles)
def test_approximate_error_quantiles_have_rank_error_within_a_fifth_of_a_percent(
    result,
):
    values = "SELECT provider, date_trunc('month', ts)::DATE AS month_start, miss AS x FROM pairs"
    result.assert_same(
        "SELECT provider, month_start, n_pairs, max_error FROM result",
        f"SELECT provider, month_start, count(*) AS n_pairs, max(x) AS max_error FROM ({values}) GROUP BY ALL",
    )
    result.assert_all("0 <= p50 AND p50 <= p90 AND p90 <= p99 AND p99 <= max_error")
    assert_rank_error(
        result,
        values,
        "provider, month_start",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        0.002,
    )


@of(profiling.approx_coverage)
def test_estimated_coverage_is_within_five_percent(result):
    exact = """(SELECT zone_id, coalesce(year(ts)::VARCHAR, 'all') AS year_label, count(*) AS n, count(DISTINCT ts) AS d
                FROM clean GROUP BY zone_id, ROLLUP (year(ts)))"""
    joined = f"result FULL JOIN {exact} USING (zone_id, year_label)"
    result.assert_all(
        "n_readings = n AND abs(n_instants - d) <= greatest(0.05 * d, 2)", joined
    )


@of(profiling.chart_sample)
def test_chart_sample_preserves_time_and_load_distributions(result):
    result.assert_same(
        "SELECT zone_id, count(DISTINCT reading_id) AS k, sum(weight) AS n FROM result GROUP BY ALL",
        "SELECT zone_id, least(count(*), 500) AS k, count(*)::DOUBLE AS n FROM usable GROUP BY ALL",
    )
    result.assert_same(
        "SELECT reading_id, zone_id, ts, mw, sample_no FROM result",
        """SELECT *, (row_number() OVER (PARTITION BY zone_id ORDER BY ts, reading_id))::INT AS sample_no
           FROM usable SEMI JOIN result USING (reading_id)""",
    )
    for column in ("ts", "mw"):
        cdfs = f"""(SELECT cume_dist() OVER so_far AS whole,
                             count(sample_no) OVER so_far / count(sample_no) OVER (PARTITION BY zone_id) AS drawn
                      FROM usable NATURAL LEFT JOIN result WINDOW so_far AS (PARTITION BY zone_id ORDER BY {column}))"""
        result.assert_all("abs(whole - drawn) <= 0.15", cdfs)
