"""Folder operations on any Hadoop file system, and atomic publishing of job output."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.session import run_concurrently

_RUN_PREFIX = "run-"
# Spark's default codec compresses double columns poorly.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class Folder:
    """A folder on storage shared by all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def mounted_path(self) -> str | None:
        """Return the local path, or ``None`` if the folder is not on a mounted file system."""
        fs, hadoop_path = self._locate()
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """List entry names in sorted order. As in Spark, names starting with ``_`` or ``.`` are skipped as hidden."""
        fs, hadoop_path = self._locate()
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        return self

    def rename(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate()
        if target.exists() or not fs.rename(hadoop_path, target._locate()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the folder recursively. Use only on uniquely named folders created by the current run."""
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back."""
        df.write.options(**PARQUET_OPTIONS).parquet(self.path)
        return self.read(df.schema)

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently, each to its own subfolder."""
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet((self / name).path),
            tables,
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def read_parts(self, table_name: str, schema: str) -> DataFrame:
        """Read ``table_name`` from every subfolder into a single DataFrame."""
        return self.spark.read.schema(schema).parquet(
            *((self / name / table_name).path for name in self.names())
        )

    @contextmanager
    def staging(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to the subfolder ``name`` on success.

        Readers never see partial output, even if the process is killed.
        """
        staging_folder = (self / f"_draft-{uuid4().hex}").create()
        try:
            yield staging_folder
            staging_folder.rename(self / name)
        except Exception:
            staging_folder.discard()
            raise


def _latest_run(root: Folder) -> int:
    suffixes = (
        name.removeprefix(_RUN_PREFIX)
        for name in root.names()
        if name.startswith(_RUN_PREFIX)
    )
    return max((int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0)


def get_published_folder(spark: SparkSession, output: str) -> Folder:
    """Return the folder of the latest committed run under ``output``."""
    root = Folder(spark, output)
    if not (run_number := _latest_run(root)):
        raise FileNotFoundError(f"no run has published to {output}")
    return root / f"{_RUN_PREFIX}{run_number:06d}"


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[Folder]:
    """Yield a staging folder for one run and publish it atomically on success (see :func:`get_published_folder`).

    A run is committed by a single rename to the next ``run-<number>``. Earlier runs are never modified, so a failure
    at any point leaves the last results readable, and a bad run is rolled back by removing its folder.
    """
    root = Folder(spark, output)
    with root.staging(f"{_RUN_PREFIX}{_latest_run(root) + 1:06d}") as staging_folder:
        yield staging_folder
