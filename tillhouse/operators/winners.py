"""Deduplicate and rank rows by key. Rows are reduced map-side first, so hot keys shuffle little data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, xxhash64

from tillhouse.functions.missing import as_column
from tillhouse.operators.joins import semi_join


def greatest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    first_by: Sequence[Column | str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the greatest row per key, comparing ``first_by`` and then the other columns from left to right.

    Nulls sort lowest. The ``aggregates`` are computed over all rows of the key and added as named columns.
    """
    sort_cols = [
        as_column(column).alias(f"_rank_{index}")
        for index, column in enumerate(first_by)
    ]
    max_row = F.max(
        struct(*sort_cols, *[name for name in rows.columns if name not in key])
    ).alias("_greatest")
    aggregated_df = rows.groupBy(*key).agg(
        max_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated_df.select(
        *[name if name in key else f"_greatest.{name}" for name in rows.columns],
        *aggregates,
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_no``.

    For limits of up to 1,000, Spark applies the row number filter both before and after the shuffle.
    """
    ranked_df = rows.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank_no") <= n)


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``variant_count`` (the number of distinct rows).

    Most keys are unique, so candidates are found by counting key hashes and only their rows are compared in full.
    """
    hashed_df = rows.withColumn("_digest", xxhash64(*key))
    duplicate_hashes_df = (
        hashed_df.groupBy("_digest").count().filter(col("count") > 1).select("_digest")
    )
    return (
        semi_join(hashed_df, duplicate_hashes_df)
        .groupBy(*rows.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )
