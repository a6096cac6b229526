"""Shared helpers for corpus operators. Documents have an integer ``doc_id`` and a ``text`` column, both nullable."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    equal_null,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch

# Spark config overrides applied while a step's output is being saved.
_STEP_SETTINGS = {
    # Spark keeps shuffle files until garbage collection finds them unused. Cleaning them up after each step limits
    # peak disk usage to that of the largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since the executor and its Python worker each hold a batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class CorpusScratch(Scratch):
    """Scratch space tuned for corpus-sized intermediate results."""

    def save(
        self, df: DataFrame, partition_by: str | None = None, **options: object
    ) -> DataFrame:
        previous_settings = {name: self.spark.conf.get(name) for name in _STEP_SETTINGS}
        self._set(_STEP_SETTINGS)
        try:
            return super().save(df, partition_by, **{"compression": "zstd", **options})
        finally:
            self._set(previous_settings)

    def _set(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self.spark.conf.set(name, value)


def checkpoint_result(result: DataFrame) -> DataFrame:
    """Materialise the result separately so that the scratch space it was computed from can be deleted."""
    return CorpusScratch(result.sparkSession).save(result)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (empty if null) and ``extra_cols`` to avoid collisions with operator columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and substitute the Unicode replacement character for invalid UTF-8."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


class KeyedTexts(NamedTuple):
    """Texts with a ``row_key``. ``rows`` holds every row; ``distinct`` is deduplicated and safe to group by key."""

    rows: DataFrame
    distinct: DataFrame


def with_row_keys(texts: DataFrame, scratch: Scratch) -> KeyedTexts:
    """Add a non-null ``row_key`` that two rows share only if they have the same id and text.

    The key is ``doc_id`` where that is non-null and unique, as ids compress far better than hashes in a shuffle. Only
    texts with null or duplicate ids are shuffled for deduplication, after each task drops its local duplicates.
    """
    id_flags = texts.groupBy("doc_id").agg((count("*") > 1).alias("ambiguous"))
    ambiguous_ids = scratch.save(id_flags.filter(col("ambiguous") | isnull("doc_id")))
    if ambiguous_ids.isEmpty():
        keyed_df = texts.withColumn("row_key", col("doc_id"))
        return KeyedTexts(keyed_df, keyed_df)
    has_unique_id = isnull("ambiguous")
    row_key = when(has_unique_id, col("doc_id")).otherwise(xxhash64("doc_id", "text"))
    keyed_df = lookup_join(texts, ambiguous_ids, "doc_id", match_nulls=True).withColumn(
        "row_key", row_key
    )
    distinct_df = keyed_df.filter(has_unique_id).union(
        scratch.save(keyed_df.filter(~has_unique_id).distinct())
    )
    return KeyedTexts(keyed_df.drop("ambiguous"), distinct_df.drop("ambiguous"))


def text_hash() -> Column:
    """Hash the text to distinguish rows sharing a ``doc_id``. Results carry it as a key for ``join_to_documents``."""
    return xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str, struct_name: str | None = None
) -> DataFrame:
    """Join documents to results on ``doc_id`` and ``text_hash``, nesting the result columns under ``struct_name``."""
    struct_name = struct_name or unique_column_name(docs, "finding")
    result_struct = col(struct_name)
    join_conditions = [
        equal_null(col("doc_id").cast("long"), result_struct["doc_id"]),
        text_hash() == result_struct["text_hash"],
    ]
    return docs.join(
        results.select(struct("*").alias(struct_name)), join_conditions, how
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return equal_null(crc32(col("doc_id").cast("string")) % num_folds, lit(fold))
