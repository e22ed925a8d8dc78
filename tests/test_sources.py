"""Tests for atomic output publishing and scratch storage."""

import os
from types import SimpleNamespace

import pytest

from loadloom.session import run_concurrently
from loadloom.sources.folders import Folder, get_published_folder, publishing
from loadloom.sources.scratch import (
    releasing_scratch,
    scratch_path,
    get_checkpoint_folder,
)

SCHEMA = "key int, version int, value string"


def make_versioned_df(spark, *rows):
    return spark.sql(
        f"VALUES {', '.join(map(repr, rows))} AS rows(key, version, value)"
    )


def test_rerun_replaces_output_and_failed_run_preserves_it(spark, folder):
    for run in (1, 2):
        with publishing(spark, folder.path) as staging:
            (staging / "table").write(spark.range(run))
    with pytest.raises(RuntimeError), publishing(spark, folder.path) as staging:
        (staging / "table").write(spark.range(3))
        raise RuntimeError("stopped half way")
    assert (get_published_folder(spark, folder.path) / "table").read().count() == 2
    assert sorted(os.listdir(folder.path)) == ["run-000001", "run-000002"]


@pytest.mark.parametrize(("is_renamed", "n_rows"), [(False, 1), (True, 2)])
def test_publishing_is_atomic_on_failure_before_or_after_rename(
    spark, folder, monkeypatch, is_renamed, n_rows
):
    def failing_rename(source, target, original_rename=Folder.rename):
        if is_renamed:
            original_rename(source, target)
        raise OSError("the connection is lost")

    with publishing(spark, folder.path) as staging:
        (staging / "table").write(spark.range(1))
    monkeypatch.setattr(Folder, "rename", failing_rename)
    with pytest.raises(OSError, match="lost"), publishing(
        spark, folder.path
    ) as staging:
        (staging / "table").write(spark.range(2))
    assert (get_published_folder(spark, folder.path) / "table").read().count() == n_rows


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    def create_scratch_folder(label):
        return Folder(spark, scratch_path(spark, label)).create()

    existing_folder = create_scratch_folder("earlier")
    with releasing_scratch():
        job_folders = [
            create_scratch_folder("own"),
            *run_concurrently(spark, create_scratch_folder, ["threaded"]),
        ]
    assert [folder.exists() for folder in (existing_folder, *job_folders)] == [
        True,
        False,
        False,
    ]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
