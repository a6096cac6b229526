"""Upsert rows into a table by key. The changes must have unique, non-null keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    equal_null,
    first,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.sources.scratch import Scratch

# Batches of up to this many rows use a lookup join, which allows Spark to broadcast them.
SMALL_BATCH_ROWS = 250_000
# Keys with roughly this many stored rows or more are excluded from joins that can't split skewed partitions.
HOT_KEY_ROWS = 500_000

_HOT_KEY_SAMPLE_ROWS = 50
_MAX_HOT_KEYS = 1000
# Spark auto-broadcasts changes with up to this many keys, so no Bloom filter is needed.
_FEW_KEYS = 50_000
# The Bloom filter uses 64-bit words. Once it reaches its maximum size, more keys only raise the false positive rate.
_KEYS_PER_WORD = 8
_MAX_WORDS = 1 << 21


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
    small_batch: int = SMALL_BATCH_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, preserving existing duplicates. ``changes`` should be cheap to re-read.

    Small batches use a lookup join and don't shuffle the table. Large batches use a single full outer join, in which
    Spark can't split skewed partitions, so hot keys still use the lookup join. See ``update`` for ``newer_by``.
    """

    def upsert_by_lookup(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return union_all(
            [update(stored, changes, key, newer_by), find_inserts(stored, changes, key)]
        )

    if changes.count() <= small_batch:
        return upsert_by_lookup(stored, changes)
    is_hot_key = _has_hot_key(stored, key, hot_key_rows)
    joined_df = stored.filter(~is_hot_key).join(
        _pack_changes(changes.filter(~is_hot_key), key), list(key), "full"
    )
    return upsert_by_lookup(
        stored.filter(is_hot_key), changes.filter(is_hot_key)
    ).unionByName(_apply_changes(joined_df, newer_by))


def upsert_in_order(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert and sort by key. The sort puts each change before its stored rows, so only one shuffle is needed."""
    is_stored = isnull("_change")
    key_window = Window.partitionBy(*key).orderBy(is_stored)
    change = first("_change").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_stored_or_insert = is_stored | lead(is_stored).over(key_window).isNull()
    combined_df = union_all([stored, _pack_changes(changes, key)]).repartitionByRange(
        *key
    )
    matched_df = (
        combined_df.withColumns({"_is_kept": is_stored_or_insert, "_change": change})
        .filter("_is_kept")
        .drop("_is_kept")
    )
    return _apply_changes(matched_df, newer_by).sortWithinPartitions(*key)


def changed_at(
    stored: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return ``transform(stored)`` for a transform that only affects rows matching ``keys``.

    The key columns must have the same types in both DataFrames. A broadcast Bloom filter on the keys lets nearly all
    other rows bypass the transform's shuffles.
    """
    if (key_count := keys.count()) <= _FEW_KEYS:
        return transform(stored)
    word_index = pmod(
        xxhash64(*keys.columns), lit(min(key_count // _KEYS_PER_WORD + 1, _MAX_WORDS))
    )
    bit_positions = [
        pmod(xxhash64(lit(seed), *keys.columns), lit(64)).cast("int")
        for seed in range(4)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter_df = scratch.save(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_bits"))
    )
    probed_df = stored.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    may_match = equal_null(col("_bits").bitwiseAND(key_mask), key_mask)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).select(*stored.columns)
        for condition in (may_match, ~may_match)
    )
    return union_all([transform(candidates_df), unmatched_df])


def update(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Return all stored rows, overwriting matched rows with the values from ``changes``, including nulls.

    With ``newer_by``, a change applies only if it is greater than the stored row on those columns (nulls sort lowest).
    """
    return _apply_changes(
        lookup_join(stored, _pack_changes(changes, key), key), newer_by
    )


def find_inserts(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes whose key is not in ``stored``.

    Hot stored keys are deduplicated map-side before the shuffle. With few changes, Spark filters on them even earlier.
    """
    existing_keys_df = (
        stored.select(*key)
        .distinct()
        .join(changes.select(*key), list(key), "left_semi")
    )
    return changes.join(existing_keys_df, list(key), "left_anti")


def _pack_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return changes.select(
        *key,
        struct(*[name for name in changes.columns if name not in key]).alias("_change"),
    )


def _apply_changes(joined_df: DataFrame, newer_by: Sequence[str]) -> DataFrame:
    change = col("_change")
    should_apply = change.isNotNull()
    if newer_by:
        should_apply &= struct(
            *[change[name].alias(name) for name in newer_by]
        ) > struct(*newer_by)
    value_cols = joined_df.schema["_change"].dataType.names
    updates = {
        name: when(should_apply, change[name]).otherwise(col(name))
        for name in value_cols
    }
    return joined_df.withColumns(updates).drop("_change")


def _has_hot_key(df: DataFrame, key: Sequence[str], hot_key_rows: int) -> Column:
    """Build a hot key predicate from a sample. Sampling error affects only the join strategy, not the result."""
    key_hash = xxhash64(*key)
    fraction = min(_HOT_KEY_SAMPLE_ROWS / hot_key_rows, 1.0)
    counts_df = (
        df.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
    )
    hot_keys = (
        counts_df.filter(col("count") >= hot_key_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys])
