"""Tests for job outputs and logs, run through the CLI where a command exists."""

import logging
import math
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadloom.boosting import Settings, predict
from loadloom.cli import build_parser
from loadloom.functions.errors import rmse
from loadloom.operators.cleaning import clean
from loadloom.plans import history, ranges, splits
from loadloom.sources.scratch import get_checkpoint_folder
from loadloom.sources.tables import read_readings, read_table
from loadloom.streaming.load import RollingState
from tests.made_up import HOUR, make_seasonal_load
from tests.support import write_tables

FIRST_RUN = "run-000001"
FAST_SETTINGS = Settings(max_trees=15, max_depth=3, learning_rate=0.5, patience=5)


@pytest.fixture(scope="module")
def load_rows():
    """A zone with six years of readings every seven hours, a tiny zone, and two invalid readings."""
    return [
        *make_seasonal_load(1, datetime(2012, 6, 1), 7500, 7 * HOUR),
        *make_seasonal_load(2, datetime(2018, 1, 1), 5, first_id=8000),
        (9000, 1, None, 25000.0, datetime(2018, 1, 1)),
        (9001, 1, datetime(2014, 1, 1), None, datetime(2018, 1, 1)),
    ]


@pytest.fixture(scope="module")
def load_dir(tmp_path_factory, load_rows):
    return write_tables(tmp_path_factory.mktemp("load"), load_readings=load_rows)


@pytest.fixture
def command(spark, caplog):
    caplog.set_level(logging.INFO, "loadloom")

    def run(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)

    return run


def read_output(path, name):
    return pq.read_table(Path(path) / FIRST_RUN / name)


def read_csv_lines(path, name):
    files = [
        file.read_text().splitlines()
        for file in (Path(path) / FIRST_RUN / name).glob("*.csv")
    ]
    return {lines[0] for lines in files}, [
        line for lines in files for line in lines[1:]
    ]


def make_meter_csv(rows):
    return "Datetime,NORTH_MW\n" + "".join(
        f"{ts},{mw}\n" for _, zone, ts, mw, _ in rows if zone == 1
    )


def write_landing_file(landing_dir, zone, file_id, text):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / f"zone_id={zone}.file_id={file_id} relevé (copy).CSV").write_text(
        text
    )


def test_holdout_job_reads_meter_csv_and_writes_analysis(
    command, load_rows, tmp_path, caplog
):
    (tmp_path / "meter.csv").write_text(make_meter_csv(load_rows))
    options = ("--format", "meter-csv", "--cutoff", "01-Jan-2017", "--max-trees", 150)
    command("holdout", tmp_path / "meter.csv", tmp_path, *options)
    assert read_output(tmp_path, "input_counts").to_pylist() == [
        {"n_rows": 7502, "n_unusable": 2}
    ]
    predictions = read_output(tmp_path, "predictions").to_pylist()
    assert len(predictions) == 7500
    assert all(
        (row["prediction"] is not None) == (row["ts"].year >= 2017)
        for row in predictions
    )
    assert sorted(read_output(tmp_path, "training_log")["round_no"].to_pylist()) == [
        0,
        100,
        149,
    ]
    row_counts = {
        "model": 150,
        "scores": 1,
        "importance": 6,
        "extreme_days": 20,
        "close_ups": 24,
    }
    assert {name: len(read_output(tmp_path, name)) for name in row_counts} == row_counts
    assert "2 are unusable" in caplog.text
    assert "[100] 1 models, train RMSE" in caplog.text


def test_backtest_job_applies_fold_options_and_reports_short_zones(
    command, load_dir, tmp_path, caplog
):
    options = ("--folds", 2, "--test-size", 100, "--gap", 10, "--floor", 0)
    command(
        "backtest",
        f"{load_dir}/load_readings.parquet",
        tmp_path,
        *options,
        "--max-trees",
        3,
    )
    assert len(read_output(tmp_path, "predictions")) == 200
    assert len(read_output(tmp_path, "fold_scores")) == 2
    assert set(read_output(tmp_path, "training_log")["n_train"].to_pylist()) == {
        7290,
        7390,
    }
    assert read_output(tmp_path, "short_zones").to_pylist() == [
        {"zone_id": 2, "n_rows": 5}
    ]
    assert "1 zones too short for folds" in caplog.text


def test_saved_model_reproduces_published_forecast(command, load_dir, tmp_path):
    input_path = f"{load_dir}/load_readings.parquet"
    fit_dir = tmp_path / "fitted"
    predict_dir = tmp_path / "reloaded"
    command("forecast", input_path, fit_dir, "--horizon-days", 2, "--max-trees", 30)
    command(
        "predict",
        input_path,
        fit_dir / FIRST_RUN / "model",
        predict_dir,
        "--horizon-days",
        2,
    )
    (header,), forecast_lines = read_csv_lines(fit_dir, "forecast")
    assert header.startswith("zone_id,ts,hour,") and header.endswith(
        ",lag3,is_future,prediction"
    )
    assert len(forecast_lines) == 2 * 49
    expected = {(*line.split(",")[:2], line.split(",")[-1]) for line in forecast_lines}
    assert {
        tuple(line.split(",")) for line in read_csv_lines(predict_dir, "forecast")[1]
    } == expected


def test_saved_model_reflects_feature_depth_and_learning_rate_options(
    spark, command, load_dir, tmp_path
):
    def list_scratch_tables():
        return [
            name
            for name in get_checkpoint_folder(spark).names()
            if name.startswith(("table-", "fit-"))
        ]

    argv = (
        "forecast",
        f"{load_dir}/load_readings.parquet",
        tmp_path,
        "--horizon-days",
        1,
    )
    before = list_scratch_tables()
    command(
        *argv,
        "--max-trees",
        8,
        "--max-depth",
        2,
        "--learning-rate",
        1,
        "--features",
        "hour",
        "weekofyear",
    )
    trees = (
        read_output(tmp_path, "model")
        .sort_by([("zone_id", "ascending"), ("tree_id", "ascending")])
        .to_pylist()
    )
    assert {node["feature"] for tree in trees for node in tree["nodes"]} == {
        "hour",
        "weekofyear",
        None,
    }
    assert max(len(tree["nodes"]) for tree in trees) == 7
    assert trees[0]["nodes"][-1]["leaf_value"] > 20_000
    assert list_scratch_tables() == before
    with pytest.raises(ValueError, match="choose distinct features"):
        command(*argv, "--features", "mean_6")


def test_tuning_refits_each_zone_with_best_candidate_and_tree_count(
    command, load_dir, tmp_path
):
    candidates = ("year:1:0.5:2", "hour,dayofyear:3:0.5:2", "hour,dayofyear:3:0.5:2")
    command(
        "tune",
        f"{load_dir}/load_readings.parquet",
        tmp_path,
        "--horizon-days",
        1,
        "--candidates",
        *candidates,
    )
    tuned, short_zone = read_output(tmp_path, "choices").sort_by("zone_id").to_pylist()
    folds = read_output(tmp_path, "fold_scores").to_pandas().query("candidate == 2")
    assert (tuned["winner"], tuned["features"], tuned["max_depth"]) == (
        2,
        ["hour", "dayofyear"],
        3,
    )
    assert (
        tuned["rmse_1"]
        > tuned["rmse_2"]
        == tuned["rmse_3"]
        == pytest.approx(folds["rmse"].mean())
    )
    assert tuned["n_trees"] == math.ceil((folds["best_round"] + 1).sum() / 5)
    assert (short_zone["winner"], short_zone["n_trees"], short_zone["rmse_1"]) == (
        1,
        500,
        None,
    )
    assert Counter(read_output(tmp_path, "model")["zone_id"].to_pylist()) == {
        1: tuned["n_trees"],
        2: 500,
    }
    assert read_output(tmp_path, "short_zones")["zone_id"].to_pylist() == [2]
    assert len(read_csv_lines(tmp_path, "forecast")[1]) == 2 * 25
    with pytest.raises(ValueError, match="horizon"):
        command(
            "tune", f"{load_dir}/load_readings.parquet", tmp_path, "--horizon-days", 365
        )


def test_query_command_runs_query_by_name(command, load_dir, tmp_path):
    command("query", "head_tail_rows", load_dir, tmp_path)
    assert len(read_output(tmp_path, "head_tail_rows")) == 20


def test_watch_processes_pending_input_files(command, load_dir, folder, tmp_path):
    (tmp_path / "inbox" / "load_readings").mkdir(parents=True)
    shutil.copy(
        f"{load_dir}/load_readings.parquet", tmp_path / "inbox" / "load_readings"
    )
    command("watch", "rolling-state", load_dir, tmp_path / "inbox", tmp_path / "state")
    assert sorted(
        row.reading_id for row in RollingState(folder / "state").result().collect()
    ) == [7499, 8004]


def test_cleaning_reports_kept_and_dropped_counts(spark, load_dir, tmp_path):
    n_kept = history.publish_clean_history(
        read_readings(spark, load_dir), str(tmp_path), floor=30_000
    ).count()
    assert read_output(tmp_path, "counts").to_pylist() == [
        {"n_kept": n_kept, "n_dropped": 7507 - n_kept}
    ]


def test_sorted_history_is_globally_ordered_across_files(
    spark, medium_data, tmp_path, unmerged_partitions
):
    history.publish_sorted_history(read_readings(spark, medium_data), str(tmp_path))
    files = sorted(tmp_path.glob(f"{FIRST_RUN}/readings/*.parquet"))
    positions = [
        pos for file in files for pos in pq.read_table(file)["pos"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(len(positions)))


@pytest.mark.parametrize(("train_on_cutoff", "n_train"), [(False, 0), (True, 1)])
def test_holdout_writes_train_and_test_tables(
    spark, load_dir, tmp_path, train_on_cutoff, n_train
):
    splits.publish_holdout(
        read_readings(spark, load_dir), str(tmp_path), "01-Jun-2012", train_on_cutoff
    )
    assert (
        len(read_output(tmp_path, "train")),
        len(read_output(tmp_path, "test")),
    ) == (n_train, 7506 - n_train)


def test_rejected_requests_are_reported(spark, awkward_data, caplog):
    ranges.requested_grids(spark, awkward_data)
    assert "272 requests rejected" in caplog.text
