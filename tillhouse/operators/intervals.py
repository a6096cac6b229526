"""Point-in-time joins against versioned records, with support for overlapping validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.dates import to_calendar_date, start_of_day, seconds_between
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.sources.scratch import Scratch

# Histories with up to this many versions are collected into an array and scanned linearly.
SHORT_HISTORY_THRESHOLD = 64

# Timestamps are encoded with the day in the high bits and the microsecond of the day in the low bits.
_DAY_BITS = 24
_MICROSECOND_BITS = 37
_TIME_BITS = _DAY_BITS + _MICROSECOND_BITS


def with_version_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add the ``version`` struct valid at ``time_col``, or null if there is none, without duplicating rows.

    ``versions`` contains the key, ``start_date``, ``end_date`` and value columns. If several versions are valid, the
    one with the latest start is selected, with ties broken by the greatest value columns.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, "start_date", "end_date")
    ]
    version = struct("start_date", *value_cols, "end_date").alias("version")
    versions = versions.filter(isnotnull(key)).select(key, version)
    long_history_keys = (
        versions.groupBy(key)
        .count()
        .filter(col("count") > short_history_threshold)
        .select(key)
    )
    if long_history_keys.isEmpty():
        return _join_short_histories(df, versions, key, time_col)
    short_matches = _join_short_histories(
        df, anti_join(versions, long_history_keys), key, time_col
    )
    long_matches = _join_by_time_blocks(
        df.select(key, time_col), semi_join(versions, long_history_keys), key, time_col
    )
    joined = lookup_join(
        short_matches,
        long_matches.withColumnRenamed("version", "_from_long"),
        [key, time_col],
    )
    return joined.withColumn("version", coalesce("version", "_from_long")).drop(
        "_from_long"
    )


def _join_short_histories(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Split short histories into non-overlapping periods, resolving each to one version, so rows join at most once."""
    period_start = col("_since")
    period_end = col("_until")
    history = col("history")

    def is_valid(version: Column) -> Column:
        return (version.start_date <= period_start) & (
            version.end_date.isNull() | (version.end_date > period_start)
        )

    periods = (
        versions.groupBy(key)
        .agg(collect_list("version").alias("history"))
        .withColumn(
            "cuts",
            sort_array(
                array_compact(array_union(history.start_date, history.end_date))
            ),
        )
        .select("*", posexplode("cuts").alias("cut_no", "_since"))
        .withColumn("_until", get("cuts", col("cut_no") + 1))
        .withColumn("version", array_max(F.filter(history, is_valid)))
        .select(key, period_start, period_end, "version")
    )
    range_conditions = [
        period_start <= col(time_col),
        period_end.isNull() | (period_end > col(time_col)),
    ]
    return lookup_join(df, periods, key, only_if=range_conditions).drop(
        "_since", "_until"
    )


def _join_by_time_blocks(
    timestamps: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Look up the version for each key and timestamp without a per-key cross join.

    Each validity interval is split into aligned power-of-two blocks, at most two per length, and each block keeps its
    highest-priority version. A timestamp falls in one block per length, so only a few equi-join lookups are needed.
    """
    intervals = versions.distinct().select(
        key,
        "version",
        _encode_time(col("version.start_date")).alias("first"),
        coalesce(_encode_time(col("version.end_date")), lit(2**_TIME_BITS)).alias(
            "beyond"
        ),
        explode(lit([2**bits for bits in range(_TIME_BITS + 1)])).alias("length"),
    )
    low = expr("(first + length - 1) div length")
    high = expr("beyond div length")
    # The range between the two boundary blocks is covered by longer blocks.
    boundary_blocks = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    blocks = Scratch(timestamps.sparkSession).save(
        intervals.filter(low < high)
        .select(key, "version", "length", explode(boundary_blocks).alias("block"))
        .groupBy(key, "length", "block")
        .agg(F.max("version").alias("version"))
    )
    block_lengths = blocks.groupBy(key).agg(collect_set("length").alias("lengths"))
    lookup_keys = (
        lookup_join(timestamps, block_lengths, key, "inner")
        .distinct()
        .select(
            key,
            time_col,
            _encode_time(col(time_col)).alias("number"),
            explode("lengths").alias("length"),
        )
        .withColumn("block", expr("number div length"))
    )
    matches = lookup_join(lookup_keys, blocks, [key, "length", "block"], "inner")
    return matches.groupBy(key, time_col).agg(F.max("version").alias("version"))


def _encode_time(timestamp: Column) -> Column:
    """Encode a timestamp as an order-preserving long. Midnight has zero low bits, so whole days need few blocks."""
    day = unix_date(to_calendar_date(timestamp)).cast("long") + 2 ** (_DAY_BITS - 1)
    microsecond = (
        seconds_between(start_of_day(timestamp), timestamp) * 1_000_000
    ).cast("long")
    return shiftleft(day, _MICROSECOND_BITS) + microsecond
