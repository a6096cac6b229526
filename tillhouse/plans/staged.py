"""Null normalization, key validation and deduplication rules that every job applies to staged rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.missing import finite, is_present, nan_to_null
from tillhouse.operators.joins import anti_join, union_all
from tillhouse.operators.winners import greatest_per_key, find_duplicate_keys
from tillhouse.schema import LOAD_TIME, PRICE, TEXT, Feed
from tillhouse.sources.warehouse import Batch, Warehouse

INCOMPLETE_KEY = "incomplete key"


class AmbiguousLoadError(Exception):
    """Raised when a load has conflicting values for a key and tie-breaking is disabled."""


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace ``nan`` strings and non-finite numbers with null."""
    normalizers = {TEXT: nan_to_null, PRICE: finite}
    return df.withColumns(
        {
            f.name: normalizers[f.dataType](f.name)
            for f in df.schema
            if f.dataType in normalizers
        }
    )


def has_key(feed: Feed) -> Column:
    """Return a predicate that is true when all of the feed's key columns are populated."""
    return reduce(
        lambda left, right: left & right, [is_present(name) for name in feed.key]
    )


def get_valid_records(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the staged rows that have a complete key, with missing values normalized to null."""
    return normalize_nulls(staged.filter(has_key(feed)))


def get_latest_records(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid record per key by load time, breaking ties by the greatest values in column order."""
    return greatest_per_key(
        get_valid_records(staged, feed), feed.key, first_by=[LOAD_TIME]
    )


def find_key_conflicts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys that have conflicting values within a single load of a feed."""
    conflicts = find_duplicate_keys(
        get_valid_records(staged, feed), [LOAD_TIME, *feed.key]
    ).filter(col("variant_count") > 1)
    first_key, second_key, *_ = [*map(col, feed.key), lit("")]
    keys = [first_key.alias("first_key"), second_key.alias("second_key")]
    return conflicts.select(
        lit(feed.name).alias("feed"), LOAD_TIME, *keys, "row_count", "variant_count"
    )


def check_no_key_conflicts(staged: DataFrame, feed: Feed) -> None:
    """Raise ``AmbiguousLoadError`` if any key has conflicting values within a single load."""
    if conflict := find_key_conflicts(staged, feed).first():
        raise AmbiguousLoadError(
            f"one load has different values for a key: {conflict.asDict()}"
        )


def quarantine_table(feed: Feed) -> str:
    """Return the name of the table that holds the feed's rejected staged rows."""
    return f"rejected_{feed.name}_rows"


def quarantine(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, batch: Batch | None = None
) -> None:
    """Append staged rows with an incomplete key to the quarantine table, preserving their original values."""
    rejected = staged.filter(~has_key(feed)).withColumn("reason", lit(INCOMPLETE_KEY))
    append_to_side_table(warehouse, quarantine_table(feed), rejected, batch)


def append_to_side_table(
    warehouse: Warehouse, table: str, df: DataFrame, batch: Batch | None = None
) -> None:
    """Append rows to a side table. Without a ``batch`` to detect reruns, skip existing rows to stay idempotent."""
    if batch is None and warehouse.exists(table):
        stored = union_all([warehouse.read(table), df.limit(0)]).select(*df.columns)
        df = anti_join(df, stored.distinct(), match_nulls=True)
    warehouse.append(table, df, batch)
