"""Tests for gradient-boosted tree training and prediction."""

import logging
import random
import tracemalloc
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD
from pyspark.sql import functions as F

from loadloom import limits
from loadloom.boosting import (
    Settings,
    analysis,
    error_curve,
    fit,
    fit_candidates,
    predict,
    prepare,
    sharded,
)
from loadloom.boosting.batches import pack_parcels, unpack_batches
from loadloom.boosting.growth import _best_splits, boost, run_boosters
from loadloom.boosting.histograms import Bins, Block, Question, Request, Totals
from loadloom.boosting.thresholds import (
    _compress_range,
    _thresholds,
    compute_cuts_in_task,
)
from loadloom.operators.features import CALENDAR_FEATURES, with_calendar
from loadloom.operators.splits import is_at_or_after_cutoff
from loadloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.made_up import HOUR, make_leaf, make_seasonal_load, split
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    make_readings_df,
    with_limits,
)

FEATURES = ["a", "b", "c"]
SMALL_SETTINGS = Settings(max_trees=6, max_depth=3, learning_rate=0.5)


def collect_trees(models, **filters):
    trees = models.trees
    for name, value in filters.items():
        trees = trees.where(F.col(name) == value)
    return trees.toArrow().sort_by("tree_id")["nodes"].to_pylist()


def train_in_blocks(table, labels, n_blocks, config):
    """Train without Spark on cells split round-robin into blocks, with one bin per distinct value."""
    columns = dict(zip(FEATURES, np.array(table, float).T, strict=True))
    cuts = [
        {"feature": feature_index, "threshold": value}
        for feature_index, column in enumerate(columns.values())
        for value in np.unique(column[~np.isnan(column)])[1:]
    ]
    n = len(labels)
    cells = pa.table(
        {
            **columns,
            "_is_test": [False] * n,
            "_n": [1] * n,
            "_mean": labels,
            "_m2": [0.0] * n,
        }
    )
    bins = Bins(FEATURES, cuts)
    blocks = [
        Block.of(cells[offset::n_blocks], bins) for offset in range(min(n_blocks, n))
    ]

    def measure(requests):
        return {
            0: Totals(
                *map(
                    sum,
                    zip(*(block.measure(requests[0]) for block in blocks), strict=True),
                )
            )
        }

    return run_boosters({0: boost(bins, n, 0, config)}, measure)[0]


feature_rows = st.lists(
    st.tuples(*[st.none() | st.integers(-2, 4)] * 3), min_size=1, max_size=40
)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(feature_rows, st.integers(0, 10**6))
def test_boosting_matches_brute_force_regardless_of_block_count(table, seed):
    labels = np.random.default_rng(seed).normal(5, 20, len(table))
    fitted_trees = train_in_blocks(table, labels, 1, SMALL_SETTINGS)
    trees = [tree["nodes"] for tree in fitted_trees]
    expected = brute_force.training_curve(
        np.array(table, float), labels, trees=6, depth=3, rate=0.5
    )
    np.testing.assert_allclose(
        [tree["train_rmse"] for tree in fitted_trees], expected, rtol=1e-9
    )

    predictions = [
        brute_force.prediction(trees, dict(zip(FEATURES, row, strict=True)))
        for row in table
    ]
    assert np.sqrt(np.mean((labels - predictions) ** 2)) == pytest.approx(expected[-1])
    assert [
        tree["nodes"] for tree in train_in_blocks(table, labels, 3, SMALL_SETTINGS)
    ] == trees


@pytest.fixture(scope="module")
def rows(spark):
    """Input for four models: two regular, one with a single row of null features, and one with no training rows."""
    rng, records = random.Random(1), []
    for row_id in range(900):
        a = rng.randrange(5)
        b = rng.choice([None, float("nan"), -1.5, 0.0, 2.25, 900.0])
        c = rng.choice([None, 1, 2])
        label = (
            30 * a
            + (100 if b is None else 0)
            + (c or 0) * a
            + rng.randrange(-160, 160) / 4
        )
        records.append((row_id, "xy"[row_id % 2], a, b, c, label, row_id >= 700))
    records += [
        (900, "lone", None, None, None, 7.0, False),
        (901, "untrained", 1, 1.0, 1, 1.0, True),
    ]
    records += [
        (902, "x", 1, 1.0, 1, None, False),
        (903, "x", 1, 1.0, 1, float("inf"), False),
    ]
    schema = (
        "id long, model string, a int, b double, c long, label double, is_test boolean"
    )
    df = spark.createDataFrame(records, schema).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def training(rows):
    return prepare(rows, ["model"], FEATURES, "label", F.col("is_test"))


@pytest.fixture(scope="module")
def models(training):
    return fit(training, SMALL_SETTINGS)


def test_fit_on_aggregated_cells_matches_brute_force_on_raw_rows(rows, models):
    train = rows.where("model = 'x' and id < 700").toPandas()
    curve = models.curve.where("model = 'x'").orderBy("round_no").toPandas()
    expected = brute_force.training_curve(
        train[FEATURES], train["label"], trees=6, depth=3, rate=0.5
    )
    np.testing.assert_allclose(curve["train_rmse"], expected, rtol=1e-9)
    assert (curve["n_train"][0], curve["n_test"][0]) == (350, 100)


def test_only_models_with_training_rows_are_fitted(models):
    assert {row.model for row in models.best.collect()} == {"x", "y", "lone"}


@pytest.mark.parametrize(
    "fan_in", [32, 2], ids=["one reduce step", "several reduce steps"]
)
def test_sharded_fit_produces_same_trees_after_cache_eviction(
    spark, training, models, monkeypatch, fan_in
):
    measure = sharded.ShardedCells.measure
    request_counts = []

    def measure_with_eviction(cells, requests):
        request_counts.append(len(requests))
        if len(request_counts) % 5 == 0:
            cells.close()
        return measure(cells, requests)

    monkeypatch.setattr(sharded, "_LEAVES_PER_REFRESH", 12)
    monkeypatch.setattr(sharded, "_FAN_IN", fan_in)
    monkeypatch.setattr(sharded, "_REFRESHES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(sharded.ShardedCells, "measure", measure_with_eviction)
    with with_limits(spark, {limits.FIT_TASK_BYTES: 3000}):
        sharded_models = fit(training, SMALL_SETTINGS)
    assert set(request_counts) == {2}
    for model in ("x", "y", "lone"):
        assert collect_trees(sharded_models, model=model) == collect_trees(
            models, model=model
        )
    assert_same_rows(sharded_models.curve, models.curve)


@pytest.mark.parametrize("cells_per_task", [None, 20], ids=["in tasks", "sharded"])
def test_fit_candidates_matches_individual_fits(
    training, models, cells_per_task, caplog
):
    caplog.set_level(logging.INFO, "loadloom")
    candidates = fit_candidates(
        training,
        [replace(SMALL_SETTINGS, max_depth=1, max_trees=5), SMALL_SETTINGS],
        cells_per_task,
    )
    for model in ("x", "lone"):
        assert collect_trees(candidates, model=model, candidate=1) == collect_trees(
            models, model=model
        )
    assert [
        len(nodes) for nodes in collect_trees(candidates, model="y", candidate=0)
    ] == [3] * 5
    assert ("[0] fitting model x at depth 1" in caplog.text) == (
        cells_per_task is not None
    )


def collect_thresholds(df, max_bins):
    layouts = prepare(df, ["model"], ["x"], "x", max_bins=max_bins).layouts
    return {row.model: [cut.threshold for cut in row.cuts] for row in layouts.collect()}


def test_binning_is_consistent_across_cardinality_and_partitioning(
    spark, unmerged_partitions
):
    values = {
        "close": [40_000.0, 40_010.0],
        "neighbouring doubles": [1.0, np.nextafter(1, 2).item()],
        "400": [*range(400), *[7] * 900],
        "401": [*range(401), *[7] * 900],
        "4000": [*range(4000), *range(1000), *range(1000), *range(1000), *range(1000)],
    }
    rows = [(model, float(x)) for model, column in values.items() for x in column]
    df = spark.createDataFrame(rows, "model string, x double")
    thresholds = collect_thresholds(df, 400)
    assert thresholds["close"] == [40_005]
    assert thresholds["neighbouring doubles"] == values["neighbouring doubles"][1:]
    assert thresholds["400"] == [x + 0.5 for x in range(399)]
    assert len(thresholds["401"]) == 399
    assert set(np.bincount(np.searchsorted(thresholds["4000"], values["4000"]))) == {20}
    with with_limits(spark, {limits.GROUP_ROWS: 100}):
        assert collect_thresholds(df.repartition(5), 400) == thresholds


def test_fit_is_independent_of_other_models_test_labels_and_partitioning(rows, models):
    modified_df = rows.where("model = 'x'").repartition(7)
    modified_df = modified_df.withColumn(
        "label", F.when(F.col("is_test"), -F.col("label")).otherwise(F.col("label"))
    )
    refitted = fit(
        prepare(modified_df, ["model"], FEATURES, "label", F.col("is_test")),
        SMALL_SETTINGS,
    )
    assert collect_trees(refitted) == collect_trees(models, model="x")


def test_early_stopping_respects_patience_and_truncates_to_best_round(training):
    early_stopped = fit(
        training, replace(SMALL_SETTINGS, max_trees=200, max_depth=5, patience=4)
    )
    errors = [
        row.test_rmse
        for row in early_stopped.curve.where("model = 'y'")
        .orderBy("round_no")
        .collect()
    ]
    best_round = int(np.argmin(errors))
    assert len(errors) == best_round + 5 < 200
    assert len(collect_trees(early_stopped, model="y")) == best_round + 1
    assert len(collect_trees(early_stopped, model="lone")) == 200


def test_predictions_match_reference_tree_traversal(spark, rows, models):
    trees = {model: collect_trees(models, model=model) for model in ("x", "y", "lone")}
    with with_limits(spark, {limits.SHARD_ROWS: 100}):
        predicted = (
            predict(rows, models.trees, ["model"])
            .replace(float("nan"), None, "b")
            .collect()
        )
    assert sorted(row.id for row in predicted) == list(range(904))
    for row in predicted:
        assert row.prediction == (
            brute_force.prediction(trees[row.model], row)
            if row.model in trees
            else None
        )


def test_continuous_feature_matches_brute_force_over_quantile_bins(spark):
    df = spark.range(3000).select(
        "id",
        F.lit(0).alias("model"),
        (F.sin("id") * 1000).alias("x"),
        (F.col("id") >= 2500).alias("is_test"),
    )
    df = df.withColumn("label", F.abs("x") + 5000)
    prepared = prepare(df, ["model"], ["x"], "label", F.col("is_test"))
    model = fit(prepared, replace(SMALL_SETTINGS, start_at_mean=True))
    recomputed = error_curve(
        df, model.trees, ["model"], ["x"], "label", "is_test"
    ).where(F.col("is_test"))
    expected = model.curve.select("round_no", F.col("test_rmse").alias("rmse"))
    assert_same_rows(recomputed.select("round_no", "rmse"), expected)

    train = df.where("not is_test").toPandas()
    bins = np.searchsorted(
        [cut.threshold for cut in prepared.layouts.first().cuts],
        train["x"],
        side="right",
    )
    assert np.bincount(bins).max() < len(train) / 50
    centred = train["label"] - train["label"].mean() + 0.5
    reference_curve = brute_force.training_curve(
        bins[:, None], centred, trees=6, depth=3, rate=0.5
    )
    assert model.best.first().train_rmse == pytest.approx(reference_curve[-1], rel=1e-9)


def test_learns_daily_seasonality_and_ranks_hour_most_important(spark):
    load = with_calendar(
        make_readings_df(
            spark, make_seasonal_load(1, datetime(2012, 1, 1), 5000, 7 * HOUR)
        )
    )
    config = Settings(max_trees=40, max_depth=3, learning_rate=0.3)
    model = fit(
        prepare(
            load,
            ["zone_id"],
            CALENDAR_FEATURES,
            "mw",
            is_at_or_after_cutoff("01-01-2015"),
        ),
        config,
    )
    assert model.best.first().test_rmse < 300
    ranked = (
        analysis.importance(model.trees, ["zone_id"], CALENDAR_FEATURES)
        .orderBy("gain_rank")
        .collect()
    )
    assert [len(ranked), ranked[0].feature] == [6, "hour"]
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_predict_handles_very_deep_tree(spark):
    nodes = []
    for level in range(1500):
        nodes += [
            split("id", level + 1, 2 * level + 1, 2 * level + 2),
            make_leaf(level),
        ]
    trees = spark.createDataFrame(
        [(0, 1, [*nodes, make_leaf(-1)])], SCHEMAS["saved_trees"]
    )
    scored = predict(
        spark.range(0, 2000, 400).withColumn("zone_id", F.lit(1).cast("long")),
        trees,
        ["zone_id"],
    )
    assert collect_column(scored, "prediction", "id") == [
        0.5,
        400.5,
        800.5,
        1200.5,
        -0.5,
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"max_trees": 0},
        {"max_depth": 0},
        {"learning_rate": 1.5},
        {"patience": 0},
        {"l2": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="settings"):
        replace(SMALL_SETTINGS, **wrong)


def list_checkpoint_files(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))


def test_prepare_does_not_checkpoint_input_when_all_rows_are_distinct(spark):
    df = spark.range(150_000).select(F.lit(0).alias("model"), F.sin("id").alias("x"))
    before = list_checkpoint_files(spark)
    prepared = prepare(df, ["model"], ["x"], "x")
    assert (
        sum(path.stat().st_size for path in list_checkpoint_files(spark) - before)
        < 20_000
    )
    assert len(prepared.layouts.first().cuts) == 365


@pytest.mark.parametrize("seed", range(20))
def test_compressing_ranges_independently_preserves_thresholds(seed):
    rng = np.random.default_rng(seed)
    values = np.sort(rng.normal(size=900))
    weights = np.minimum(rng.zipf(1.6, 900), 10**5)
    parts = np.split(np.arange(900), np.unique(rng.integers(1, 900, 4)))
    compressed = [
        _compress_range(
            values[part], weights[part], weights[: part[0]].sum(), weights.sum(), 12
        )
        for part in parts
    ]
    compressed_values, compressed_weights = map(
        np.concatenate, zip(*compressed, strict=True)
    )
    assert len(compressed_values) < 200
    assert (
        _thresholds(compressed_values, compressed_weights, 12).tolist()
        == _thresholds(values, weights, 12).tolist()
    )


def test_single_model_prediction_avoids_shuffle(rows, models):
    df = rows.where("model = 'x'")
    trees = models.trees.where("model = 'x'")
    predictions = predict(df, trees, keys=())
    assert "Exchange" not in get_physical_plan(predictions)
    assert_same_rows(predictions, predict(df, trees, ["model"]), tolerance=0)
    assert set(
        collect_column(predict(df, trees.limit(0), keys=()), "prediction", "id")
    ) == {None}


def test_sharded_fit_retains_only_latest_checkpoint(spark, training, monkeypatch):
    measure = sharded.ShardedCells.measure
    before = set()
    snapshots = []

    def measure_and_record_checkpoints(cells, requests):
        if not snapshots:
            before.update(list_checkpoint_files(spark))
        totals = measure(cells, requests)
        snapshots.append(list_checkpoint_files(spark) - before)
        return totals

    monkeypatch.setattr(sharded, "_LEAVES_PER_REFRESH", 1)
    monkeypatch.setattr(sharded, "_REFRESHES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(sharded.ShardedCells, "measure", measure_and_record_checkpoints)
    fit(
        replace(training, sizes=training.sizes.where("model = 'x'")),
        replace(SMALL_SETTINGS, max_trees=3, max_depth=1),
        20,
    )
    assert len({len(files) for files in snapshots if files}) == 1
    assert not snapshots[-1] & list_checkpoint_files(spark)


def test_packed_batches_are_compressed_and_round_trip_per_model():
    ids = np.arange(30_000)
    load = np.where(ids % 7, 20_000.0 + ids * 37 % 9000, np.nan)
    cells = pa.table(
        {"_turn": ids % 3, "_is_test": ids > 25_000, "hour": ids % 24, "load": load}
    )
    schema = cells.drop_columns("_turn").schema
    packed = pa.Table.from_batches(
        pack_parcels(schema.names, 9000, cells.to_batches(4000))
    )
    assert packed.nbytes < cells.nbytes / 5
    unpacked = unpack_batches(packed.filter(packed["_turn"].to_numpy() == 1), schema)
    assert_same_rows(
        unpacked, cells.filter(ids % 3 == 1).drop_columns("_turn"), tolerance=0
    )


def test_bundling_three_calendar_features_preserves_histograms():
    hours = np.arange(20_000)
    rng = np.random.default_rng(3)
    days = hours // 24
    columns = {
        "day": days % 365,
        "hour": hours % 24,
        "weekday": days % 7,
        "year": days // 365,
    }
    columns = {name: values * 1.0 for name, values in columns.items()} | {
        "lag": rng.normal(size=len(hours))
    }
    labels = {
        "_n": hours % 3 + 1,
        "_mean": rng.normal(size=len(hours)),
        "_m2": hours * 0.0,
    }
    cells = pa.table(columns | labels | {"_is_test": hours > 18_000})
    block = Block.of(
        cells, Bins(list(columns), compute_cuts_in_task(cells, list(columns), 366))
    )
    assert len(block.bundle[1]) == 3
    condition = Question(4, 100, True)
    for paths in (
        [()],
        [((condition, True),)],
        [((condition, True),), ((condition, False),)],
    ):
        request = Request(paths=paths, quantum=2.0**-30)
        actual = block.measure(request).histograms
        assert np.array_equal(
            actual, replace(block, bundle=None).measure(request).histograms
        )


@pytest.fixture
def collected_shares(monkeypatch):
    """Record the partial aggregates that each job of a sharded fit collects to the driver."""
    results, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: results.append(collect(rdd)) or results[-1]
    )
    return results


def test_sharded_fit_reads_test_cells_only_between_trees(training, collected_shares):
    fit(
        replace(training, sizes=training.sizes.where("model = 'x'")),
        replace(SMALL_SETTINGS, max_trees=1),
        20,
    )
    assert list(map(len, collected_shares)) == [2, 2, 1, 1, 2]


def test_multi_block_job_returns_one_histogram_per_node(
    spark, training, collected_shares
):
    with with_limits(spark, {limits.FIT_TASK_BYTES: 4000}):
        fit(
            replace(training, sizes=training.sizes.where("model = 'x'")),
            replace(SMALL_SETTINGS, max_trees=1),
        )
    assert [
        sum(np.ndim(partial[0, 0][0]) == 2 for partial in job)
        for job in collected_shares
    ] == [1] * 5


def test_partition_count_is_capped_at_default_parallelism(
    spark, training, models, monkeypatch
):
    sum_partials = sharded._added_up
    partition_counts = []

    def record_partitions_and_sum(partials, n_sums):
        partition_counts.append(partials.getNumPartitions())
        return sum_partials(partials, n_sums)

    monkeypatch.setattr(sharded, "_added_up", record_partitions_and_sum)
    with with_limits(spark, {limits.FIT_TASK_BYTES: 1000}):
        sharded_models = fit(training, replace(SMALL_SETTINGS, max_trees=2))
    assert set(partition_counts) == {spark.sparkContext.defaultParallelism}
    assert (
        collect_trees(sharded_models, model="x") == collect_trees(models, model="x")[:2]
    )


def test_sharded_fit_truncates_source_query_lineage(training, monkeypatch):
    lineages, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: lineages.append(rdd.toDebugString()) or collect(rdd)
    )
    fit(
        replace(training, sizes=training.sizes.where("model = 'x'")),
        replace(SMALL_SETTINGS, max_trees=1),
        20,
    )
    assert [b"javaToPython" in lineage for lineage in lineages] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_missing_values_in_some_nodes_do_not_double_split_search_memory():
    bins = Bins(
        ["x"], [{"feature": 0, "threshold": float(value)} for value in range(5000)]
    )
    histograms = np.tile(
        np.r_[0, np.full(2000, 3 + 1j), np.full(3001, -2 + 1j)], (32, 1)
    )
    histograms[0, 0], histograms[1, 0] = 30 + 10j, -20 + 10j
    tracemalloc.start()
    try:
        conditions = [
            condition for _, condition, _ in _best_splits(histograms, bins, 1.0)
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert conditions == [Question(0, 2000, True), *[Question(0, 2000, False)] * 31]
    assert peak < 5 * histograms.nbytes


def test_large_model_is_sharded_only_if_binned_data_exceeds_task_memory(
    spark, monkeypatch
):
    df = spark.range(12_000).selectExpr(
        "id",
        "id % 2 as model",
        "if(id % 13 = 0, null, sin(id)) as lag",
        "if(model = 0, 0, cos(id * 7)) as second",
        "if(model = 0, 0, cos(id * id)) as third",
        "30000 + 900 * sin(id) + 99 * cos(id * 3) as mw",
    )
    features = ["lag", "second", "third"]
    config = Settings(3, 2, 0.1, start_at_mean=True)
    training = prepare(
        df, ["model"], features, "mw", F.col("id") >= 10_000, max_bins=32
    )
    expected = fit(training, config)
    measure = sharded.ShardedCells.measure
    request_counts = []
    monkeypatch.setattr(
        sharded.ShardedCells,
        "measure",
        lambda cells, requests: request_counts.append(len(requests))
        or measure(cells, requests),
    )
    with with_limits(spark, {limits.FIT_TASK_BYTES: 100_000}):
        actual = fit(training, config)
    assert set(request_counts) == {1}
    assert_same_rows(actual.curve, expected.curve)
    assert_same_rows(
        predict(df, actual.trees, ["model"]), predict(df, expected.trees, ["model"])
    )
