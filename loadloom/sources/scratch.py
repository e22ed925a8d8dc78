"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Scratch folders allocated to the innermost running job.
_ALLOCATED_FOLDERS: ContextVar[list[Folder]] = ContextVar("scratch folders")


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, initializing it on first use.

    The path comes from ``spark.checkpoint.dir``, which is optional only in local mode.
    There it defaults to a temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            configured_dir or _create_local_checkpoint_folder(sc.master)
        )
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def _create_local_checkpoint_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="loadloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder. An enclosing :func:`releasing_scratch` deletes it on exit."""
    folder = get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}"
    _ALLOCATED_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete scratch folders allocated in this block or decorated function on exit. Results must not depend on them."""
    folders: list[Folder] = []
    token = _ALLOCATED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _ALLOCATED_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` in the checkpoint folder and truncate its lineage."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def checkpoint_to_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet. Prefer this for large tables that benefit from column pruning."""
    spark = table.sparkSession
    return Folder(spark, scratch_path(spark, "table")).write(table)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
