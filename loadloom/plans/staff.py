"""Filter queries over the staff table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.filters import (
    matching_positions,
    filter_by_position,
    filter_by_condition,
    with_mask,
)
from loadloom.operators.ordering import with_global_position
from loadloom.sources.tables import read_table

LOW_SALARY_C_FILTER = "salary <= 100000 and age < 40 and startswith(job, 'C')"
LOW_SALARY_A_FILTER = "salary <= 100000 and age < 40 and startswith(job, 'A')"

_DETAIL_COLUMNS = ("name", "age", "salary", "job")


def _high_salary_filter(job_prefix: str) -> Column:
    return (
        (F.col("salary") >= 100_000)
        & (F.col("age") < 40)
        & F.col("job").startswith(job_prefix)
    )


def staff_predicate_mask(
    spark: SparkSession, data_dir: str, condition: str = LOW_SALARY_A_FILTER
) -> DataFrame:
    """Return all staff rows with an ``is_match`` flag for the Spark SQL predicate ``condition``."""
    return with_mask(read_table(spark, data_dir, "staff"), condition).select(
        "staff_id", "name", "job", "is_match"
    )


def staff_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union five searches for staff under 40 by salary and job, each with its own column projection.

    The second search finds the matching row positions first, then selects rows by position.
    """
    staff = read_table(spark, data_dir, "staff")
    numbered = with_global_position(staff, ["staff_id"])
    searches = [
        staff.filter(_high_salary_filter("D")).select("staff_id", "name", "job"),
        filter_by_position(
            numbered, matching_positions(numbered, _high_salary_filter("D"))
        ),
        filter_by_condition(staff, LOW_SALARY_C_FILTER),
        staff.filter(_high_salary_filter("P")).select(
            "staff_id", "name", "age", "salary"
        ),
        with_mask(staff, LOW_SALARY_A_FILTER).filter("is_match"),
    ]
    labelled = (
        df.withColumn("search_no", F.lit(search_no))
        for search_no, df in enumerate(searches, 1)
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
    return combined.select("search_no", "staff_id", "pos", *_DETAIL_COLUMNS)
