"""Temporary storage for an operator's intermediate tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.folders import Folder
from loadloom.sources.scratch import scratch_path

# Applied while writing a table: clean up its shuffle files afterwards and limit the Arrow batch size sent to Python.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A single row can be several megabytes, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_lock = Lock()
_running = Counter()
_earlier_settings = {}


class Workspace:
    """Stores Parquet tables in the session's shared folder to truncate lineage and survive executor loss.

    On exiting the ``with`` block, every stored table that was not passed to :meth:`keep` is deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` to Parquet, clean up its shuffle files and return the stored copy."""
        folder = Folder(self._spark, scratch_path(self._spark, self._label))
        with _with_write_settings(self._spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
        stored_df = folder.read(df.schema)
        self._folders[stored_df] = folder
        return stored_df

    def keep(self, stored_df: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup because the operator's result depends on it."""
        del self._folders[stored_df]
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for df in stored_dfs:
            self._folders.pop(df).discard()


@contextmanager
def _with_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the write settings, and restore the previous values once no thread is storing a table in this session."""
    with _lock:
        _running[spark] += 1
        _earlier_settings.setdefault(
            spark, {name: spark.conf.get(name) for name in _SETTINGS}
        )
        for setting in _SETTINGS.items():
            spark.conf.set(*setting)
    try:
        yield
    finally:
        with _lock:
            _running[spark] -= 1
            if not _running[spark]:
                del _running[spark]
                for setting in _earlier_settings.pop(spark).items():
                    spark.conf.set(*setting)
