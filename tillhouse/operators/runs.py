"""Collapse consecutive rows with the same values per key into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.dates import hour_of

# Maximum number of distinct timestamps for which a single task may sort a key's full history.
SINGLE_WINDOW_THRESHOLD = 1_000_000


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    single_window_threshold: int = SINGLE_WINDOW_THRESHOLD,
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``value_cols``.

    Rows must be unique by key and timestamp. Adds ``run_length``, plus ``previous`` and ``next`` structs holding the
    timestamp and values of the adjacent runs. Even a hot key has at most one row per load at this point, so a single
    window is usually enough. Falls back to hourly windows if there are too many distinct timestamps.
    """
    df = df.withColumn("run_length", lit(1))
    run_struct = struct(time_col, *value_cols)
    value_struct = struct(*value_cols)
    if df.groupBy(time_col).count().count() > single_window_threshold:
        return _collapse_runs_by_hour(df, key, time_col, run_struct, value_struct)
    key_window = Window.partitionBy(*key).orderBy(time_col)
    runs_df = _merge_adjacent_runs(
        df, key_window, lag(value_struct).over(key_window).eqNullSafe(value_struct)
    )
    return runs_df.withColumns(
        {
            "previous": lag(run_struct).over(key_window),
            "next": lead(run_struct).over(key_window),
        }
    )


def _collapse_runs_by_hour(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    run_struct: Column,
    value_struct: Column,
) -> DataFrame:
    """Collapse runs in two passes so that no task holds a key's full history.

    The first pass finds runs within each hour. Only an hour's first run can continue an earlier one, so the second
    pass compares just the first two runs and the last run of each hour across hours.
    """
    hour_window = Window.partitionBy(*key, "_hour").orderBy(time_col)
    hourly_df = df.withColumn("_hour", hour_of(time_col))
    hourly_df = _merge_adjacent_runs(
        hourly_df,
        hour_window,
        lag(value_struct).over(hour_window).eqNullSafe(value_struct),
    ).withColumns(
        {
            "previous": when(
                row_number().over(hour_window) > 2, lag(run_struct).over(hour_window)
            ),
            "next": lead(run_struct).over(hour_window),
        }
    )

    is_interior_run = isnotnull("previous") & isnotnull("next")
    cross_hour_window = Window.partitionBy(*key, "_inside_hour").orderBy(time_col)
    is_continuation = isnull("previous") & lag(value_struct).over(
        cross_hour_window
    ).eqNullSafe(value_struct)
    merged_df = _merge_adjacent_runs(
        hourly_df.withColumn("_inside_hour", when(is_interior_run, col("_hour"))),
        cross_hour_window,
        is_continuation,
    )
    return merged_df.withColumns(
        {
            "previous": coalesce("previous", lag(run_struct).over(cross_hour_window)),
            "next": coalesce("next", lead(run_struct).over(cross_hour_window)),
        }
    ).drop("_hour", "_inside_hour")


def _merge_adjacent_runs(
    df: DataFrame, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    """Drop rows that continue the previous run and add their ``run_length`` to that run's first row."""
    length_sum = F.sum("run_length")
    flagged_df = df.withColumns(
        {
            "_continues": is_continuation,
            "_before": length_sum.over(window.rowsBetween(Window.unboundedPreceding, 0))
            - col("run_length"),
            "_total": length_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    run_length = coalesce(lead("_before").over(window), "_total") - col("_before")
    return (
        flagged_df.filter(~col("_continues"))
        .withColumn("run_length", run_length)
        .drop("_continues", "_before", "_total")
    )
