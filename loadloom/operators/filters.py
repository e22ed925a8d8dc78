"""Filter rows by SQL condition strings or by position."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_condition(df: DataFrame, condition_sql: str) -> Column:
    """Parse a row-level Spark SQL condition, such as ``age < 40 and startswith(job, 'A')``.

    Raises ``ValueError`` if the expression is malformed, references an unknown column or is not boolean.
    """
    try:
        condition = F.expr(condition_sql)
        df.filter(condition)
    except AnalysisException as error:
        raise ValueError(
            f"cannot use the condition {condition_sql!r}: {error.getMessage()}"
        ) from error
    return condition


def filter_by_condition(df: DataFrame, condition_sql: str) -> DataFrame:
    """Return the rows that match a SQL condition."""
    return df.filter(parse_condition(df, condition_sql))


def with_mask(
    df: DataFrame, condition_sql: str, output_col: str = "is_match"
) -> DataFrame:
    """Add a boolean column for a SQL condition, treating null results as false."""
    return df.withColumn(
        output_col, F.coalesce(parse_condition(df, condition_sql), F.lit(False))
    )


def matching_positions(
    numbered_df: DataFrame, condition: Column, position_col: str = "pos"
) -> DataFrame:
    """Return the positions of the rows that match a condition. Positions must be assigned before filtering."""
    return numbered_df.filter(condition).select(position_col)


def filter_by_position(
    numbered_df: DataFrame, positions: DataFrame, position_col: str = "pos"
) -> DataFrame:
    """Return the rows at the given positions."""
    return numbered_df.join(positions, position_col, "left_semi")
