"""Generate rows by filling date gaps or replicating existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.session import get_shuffle_partitions

# A task can group and sort this many narrow rows in 100-200 MB of memory.
ROWS_PER_TASK = 1_000_000

_NUMBERS_PER_ROW = 10_000


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each day missing between the first and last date of a table with one row per day.

    The row count is bounded by the date range regardless of data volume, so an unpartitioned window is safe.
    """
    gap_end_date = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    exploded_df = daily_df.withColumn("_until", gap_end_date).withColumn(
        "_day", explode(sequence(date_col, "_until"))
    )
    measures = [
        when(col("_day") == col(date_col), col(name)).alias(name)
        for name in daily_df.columns
        if name != date_col
    ]
    return exploded_df.select(col("_day").alias(date_col), *measures)


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``index_col``. Large counts are split across tasks."""
    chunk_starts = sequence(lit(1).cast("long"), col(count_col), lit(_NUMBERS_PER_ROW))
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        "_first", explode(chunk_starts)
    )
    indices = sequence(
        "_first", least(col("_first") + (_NUMBERS_PER_ROW - 1), count_col)
    )
    return (
        repartition_for_explode(chunks_df, *chunks_df.columns)
        .withColumn(index_col, explode(indices))
        .drop("_first")
    )


def repartition_for_explode(
    df: DataFrame, *partition_cols: str, size: int = 0
) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise size partitions by the small input.

    Given the workload ``size`` in rows, uses enough partitions that none gets much more than ``ROWS_PER_TASK``.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), -(-size // ROWS_PER_TASK)),
        *partition_cols,
    )
