"""Size thresholds for choosing between equivalent plans. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden with the Spark config key ``setting``."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, got {value}")
        return value


# Maximum rows in an unsplit group. Larger groups are split into blocks of this size.
GROUP_ROWS = Limit("spark.loadloom.groupRows", 200_000)

# Maximum row count for broadcasting a narrow summary table.
BROADCAST_ROWS = Limit("spark.loadloom.broadcastRows", 500_000)

# Maximum readings per day for which a time-based window is re-aggregated for every row.
SPARSE_DAY_ROWS = Limit("spark.loadloom.sparseDayRows", 100)

# Maximum forecasts per timestamp for a direct join with that timestamp's readings.
PAIRED_FORECASTS = Limit("spark.loadloom.pairedForecasts", 500)

# Rows scored per copy of a model, and the minimum that justifies a separate training task.
SHARD_ROWS = Limit("spark.loadloom.shardRows", 100_000)

# Maximum bytes of training data per task. A larger model is fitted across multiple tasks.
FIT_TASK_BYTES = Limit("spark.loadloom.fitTaskBytes", 128 * 2**20)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
