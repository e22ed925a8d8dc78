"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

TREE_NODES_TYPE = (
    "array<struct<feature: string, threshold: double, left_child: int, right_child: int, "
    "missing_left: boolean, gain: double, leaf_value: double>>"
)

SCHEMAS = {
    "load_readings": "reading_id bigint, zone_id bigint, ts timestamp_ntz, mw double, received_at timestamp_ntz",
    "load_files": "file_id bigint, zone_id bigint, file_name string, content string",
    "load_revisions": "revision_id bigint, zone_id bigint, ts timestamp_ntz, mw double, withdrawn boolean",
    "outside_forecasts": (
        "forecast_id bigint, provider string, zone_id bigint, ts timestamp_ntz, "
        "issued_at timestamp_ntz, predicted_mw double"
    ),
    "range_requests": "request_id bigint, zone_id bigint, start_text string, end_text string, step string",
    "saved_trees": f"tree_id bigint, zone_id bigint, nodes {TREE_NODES_TYPE}",
    "staff": "staff_id bigint, name string, age bigint, salary bigint, job string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metered load as ``reading_id, zone_id, ts, mw``."""
    return read_table(spark, data_dir, "load_readings").drop("received_at")
