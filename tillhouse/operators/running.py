"""Row numbers and running aggregates over data too large for a single task.

Rows are split into ordered partitions of roughly equal size. Each partition is processed independently, then adjusted
by the aggregate of the preceding partitions. Spark samples to choose range boundaries, so the partitioned rows are
materialized: a task retried after a failure must see the same partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.sources.scratch import Scratch

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, output_col: str, scratch: Scratch, order_by: SortOrder = ()
) -> DataFrame:
    """Add a gapless, 1-based 64-bit row number. Without ``order_by``, the order is arbitrary and rows aren't shuffled."""
    ordered = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    partitioned = scratch.save(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collects only one row per saved partition.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.min("_place")).collect()
    )
    offsets, preceding_count = {}, 0
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = preceding_count + 1 - min_id
        preceding_count += row_count
    # Serialize as JSON to send the list to the JVM in one call instead of one per element.
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = from_json(lit(offsets_json), "array<bigint>")[col("_slice")]
    return partitioned.select(*df.columns, (col("_place") + offset).alias(output_col))


def with_preceding_sum(
    df: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    scratch: Scratch,
    **exprs: Column,
) -> DataFrame:
    """Add each named expression's sum over preceding rows with the same (non-null) key, defaulting to 0."""
    partials = _with_preceding_aggregate(df, key, order_by, scratch, F.sum, exprs)
    sums = [
        (zero_if_null(f"_carried.{name}") + zero_if_null(f"_in_slice.{name}")).alias(
            name
        )
        for name in exprs
    ]
    return partials.select(*df.columns, *sums)


def with_preceding_max(
    df: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    scratch: Scratch,
    **exprs: Column,
) -> DataFrame:
    """Add each named expression's maximum over preceding rows with the same (non-null) key, defaulting to null."""
    partials = _with_preceding_aggregate(df, key, order_by, scratch, F.max, exprs)
    maxima = [
        greatest(f"_carried.{name}", f"_in_slice.{name}").alias(name) for name in exprs
    ]
    return partials.select(*df.columns, *maxima)


def _with_preceding_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    scratch: Scratch,
    agg_func: Callable[[Column], Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    def aggregate_over(window: WindowSpec, exprs: Mapping[str, Column]) -> Column:
        return struct(
            *[agg_func(expr).over(window).alias(name) for name, expr in exprs.items()]
        )

    partitioned = scratch.save(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_cols = [*key, "_slice"]
    preceding_partitions = _preceding_rows_window(key, ["_slice"])
    partition_aggs = partitioned.groupBy(*group_cols).agg(
        *[agg_func(expr).alias(name) for name, expr in exprs.items()]
    )
    carryover = partition_aggs.select(
        *group_cols,
        aggregate_over(preceding_partitions, {name: col(name) for name in exprs}).alias(
            "_carried"
        ),
        count("*").over(preceding_partitions).alias("_earlier_slices"),
    )
    # Only a partition's first key can start in an earlier partition, so the broadcast has at most one row per partition.
    carryover = broadcast(carryover.filter(col("_earlier_slices") > 0))
    return partitioned.withColumn(
        "_in_slice", aggregate_over(_preceding_rows_window(group_cols, order_by), exprs)
    ).join(carryover, group_cols, "left")


def _preceding_rows_window(key: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
