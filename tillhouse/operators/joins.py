"""Skew-tolerant joins that split a hot key across multiple tasks.

Adaptive query execution (AQE) broadcasts a side that turns out to be small and otherwise splits skewed partitions. It
skips the split when the join shares its partitioning with an upstream or downstream aggregation, which is typical when
joining facts to one row per key. Spark partitions a null-safe comparison differently from a plain join key, so these
joins always get their own shuffles, which AQE can split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
)

# ID gaps smaller than this rarely span a full Parquet page.
_MIN_RANGE_GAP = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    only_if: Sequence[Column] = (),
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, joining on the shared ``key`` columns and ``only_if`` conditions."""
    key_aliases = {
        name: f"_sought_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    if not match_nulls:
        lookup_df = lookup_df.filter(
            reduce(
                lambda left, right: left & right,
                [isnotnull(name) for name in key_aliases],
            )
        )
    key_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, *only_if], how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Return rows that match a row of ``keys`` on all of its columns."""
    return lookup_join(df, keys, keys.columns, "left_semi", match_nulls)


def anti_join(df: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Return rows with no match in ``keys``. AQE can only split ``df``, so ``keys`` should have few duplicates."""
    return lookup_join(df, keys, keys.columns, "left_anti", match_nulls)


def build_key_range_filter(
    keys: DataFrame, num_partitions: int = 16, gaps: int = 64
) -> Column:
    """Build a predicate from a few ranges that cover every value in the first column of ``keys``.

    Unlike a join, it is pushed down to the Parquet scan, enabling data skipping on tables sorted by that key. The keys
    are split into ``num_partitions`` equal-sized ranges and again at their widest ``gaps``, so a few updates to old
    keys among many new ones don't force a scan of everything in between.
    """
    key = col(keys.columns[0])
    boundaries = _find_range_boundaries(
        keys.select(key.alias("key")).dropna().distinct(), num_partitions, gaps
    ).collect()
    if "\N{REPLACEMENT CHARACTER}" in str(boundaries):
        # A key with invalid UTF-8 was altered when collected to the driver and can't be used as a bound.
        return lit(True)
    lower_bounds, upper_bounds = (
        sorted(row[side] for row in boundaries if row[side] is not None)
        for side in ("after", "before")
    )
    return reduce(
        lambda left, right: left | right,
        map(key.between, lower_bounds, upper_bounds),
        key.isNull(),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_range_boundaries(
    keys: DataFrame, num_partitions: int, gaps: int
) -> DataFrame:
    """Return the keys ``before`` and ``after`` each boundary. One of them is null at either end of a partition."""
    partitioned = keys.repartitionByRange(num_partitions, "key").withColumn(
        "slice", spark_partition_id()
    )
    window = Window.partitionBy("slice").orderBy("key")
    adjacent_keys = partitioned.withColumns(
        {"before": lag("key").over(window), "after": lead("key").over(window)}
    )
    preceding_boundary = struct("before", col("key").alias("after"))
    end_boundary = when(isnull("after"), struct(col("key").alias("before"), "after"))
    candidates = adjacent_keys.select(
        inline(array_compact(array(preceding_boundary, end_boundary)))
    )

    # IDs are mostly sequential, so their digits approximate the gap width. A bad estimate only reduces data skipping.
    before, after = (
        regexp_replace(col(side).cast("string"), r"\D", "")
        for side in ("before", "after")
    )
    gap_width = F.abs(after.try_cast("double") - before.try_cast("double"))
    is_partition_edge = before.isNull() | after.isNull()
    boundaries = candidates.filter(is_partition_edge | (gap_width >= _MIN_RANGE_GAP))
    return boundaries.orderBy(is_partition_edge.desc(), gap_width.desc()).limit(
        2 * num_partitions + gaps
    )
