"""Per-group counts and sums that can be updated incrementally without a full recompute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.functions.money import from_cents
from tillhouse.functions.numbers import zero_if_null, sum_if

_MEASURE_COLUMNS = ("row_count", "amount_count", "amount_sum")


def summarize(df: DataFrame, group_col: str, weight: Column | None = None) -> DataFrame:
    """Compute the row count and the count and sum of ``amount`` (in cents) per group, including the null group.

    Each row is counted ``weight`` times. Give retracted rows a weight of -1 to produce a delta for a summary.
    """
    weight = lit(1) if weight is None else weight
    return df.groupBy(group_col).agg(
        F.sum(weight).alias("row_count"),
        sum_if(isnotnull("amount"), weight).alias("amount_count"),
        zero_if_null(F.sum(weight * col("amount"))).alias("amount_sum"),
    )


def apply_deltas(
    summary_df: DataFrame, deltas_df: DataFrame, group_col: str
) -> DataFrame:
    """Add deltas to a summary and drop groups that have no rows left."""
    merged_df = (
        summary_df.unionByName(deltas_df)
        .groupBy(group_col)
        .agg(*[F.sum(name).alias(name) for name in _MEASURE_COLUMNS])
    )
    return merged_df.filter(col("row_count") > 0)


def total_amount() -> Column:
    """Return a summary row's total in the shop's currency, or null if all amounts in the group are null."""
    return when(col("amount_count") > 0, from_cents("amount_sum"))
