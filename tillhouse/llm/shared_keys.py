"""Find the hashed features each document shares with any other. Most share none and need no further processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tillhouse.llm.arrays import (
    Batches,
    iter_chunks,
    to_list_array,
    find_runs,
    mix64,
    sort_unique_segments,
)
from tillhouse.llm.buckets import (
    PACKED_SCHEMA,
    BucketSpec,
    bucket_count,
    map_buckets,
    pack_records,
)
from tillhouse.sources.scratch import Scratch

# Returns the concatenated 64-bit keys of a batch of texts, and the key count per text. Keys may repeat.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Converts ``row_key``, its shared ``keys`` and their ``frequencies`` to the caller's output rows. Running this as a
# separate step would need a second Python worker per task.
BatchFinalizer = Callable[[pa.RecordBatch], pa.RecordBatch]

# Document frequency at which a key is hot, counting only chunks in which several documents contain it.
HOT_DOCUMENTS = 512
# Maximum number of hot keys sent to the tasks. Any other key accounts for at most about 1 / MAX_HOT_KEYS of the
# records, plus a few per chunk, and is counted in its bucket as usual.
MAX_HOT_KEYS = 1 << 16
_MIN_CHUNK_FREQUENCY = 4

_RECORD_SCHEMA = pa.schema(
    {"key": pa.uint64(), "row_key": pa.int64(), "hot": pa.bool_()}
)
_FREQUENCY_SCHEMA = pa.schema(
    {"key": pa.uint64(), "row_key": pa.int64(), "frequency": pa.int64()}
)


class SharedKeys(NamedTuple):
    """Result of ``find_shared_keys``."""

    # ``row_key`` and its distinct key count ``n_keys``, for every input row.
    sizes: DataFrame
    # Output of ``finalize`` for the rows that share at least one key. Not yet materialized.
    shared: DataFrame
    # The hot keys. Their reported frequency is a lower bound, but is consistent across rows.
    hot: pa.Array


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    finalize: BatchFinalizer,
    schema: str,
    scratch: Scratch,
) -> SharedKeys:
    """Compute each key's document frequency in ``texts`` (``row_key``, ``text``) and return each row's shared keys.

    A first pass finds the hot keys. These are known to be shared, so their records are salted to avoid skew. Records
    are then grouped by ``row_key``, which must be unique.
    """
    spark = texts.sparkSession
    texts = texts.select("row_key", "text")
    counts_df = scratch.save(
        texts.mapInArrow(
            lambda batches: _count_keys(batches, extract_keys),
            "is_row boolean, id long, n long",
        )
    )
    sizes_df = counts_df.filter("is_row").select(
        col("id").alias("row_key"), col("n").alias("n_keys")
    )
    hot_keys, hot_frequencies = _find_hot_keys(
        counts_df.filter(~col("is_row")), scratch
    )

    n_buckets = bucket_count(
        spark, 16 * (sizes_df.agg(F.sum("n_keys")).first()[0] or 0)
    )
    by_key = BucketSpec(_RECORD_SCHEMA, "key", n_buckets)
    by_row = BucketSpec(_FREQUENCY_SCHEMA, "row_key", n_buckets)

    def count_bucket_keys(buckets: Batches) -> Iterator[pa.RecordBatch]:
        return pack_records(
            (
                _count_shared_keys(bucket, hot_keys, hot_frequencies)
                for bucket in buckets
            ),
            by_row,
        )

    records_df = texts.mapInArrow(
        lambda batches: pack_records(
            _emit_key_records(batches, extract_keys, hot_keys), by_key
        ),
        PACKED_SCHEMA,
    )
    frequencies_df = map_buckets(records_df, by_key, count_bucket_keys, PACKED_SCHEMA)
    shared_df = map_buckets(
        frequencies_df,
        by_row,
        lambda buckets: (finalize(_group_keys_by_row(bucket)) for bucket in buckets),
        schema,
    )
    return SharedKeys(sizes_df, shared_df, hot_keys)


def _count_keys(
    batches: Batches, extract_keys: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield each row's distinct key count, and the row count of each key that is frequent within a chunk."""
    for chunk in iter_chunks(batches):
        keys, sizes = sort_unique_segments(*extract_keys(chunk["text"]))
        yield pa.record_batch(
            {"is_row": np.ones(len(sizes), bool), "id": chunk["row_key"], "n": sizes}
        )
        keys.sort()
        starts, row_counts = find_runs(keys)
        starts = starts[row_counts >= _MIN_CHUNK_FREQUENCY]
        row_counts = row_counts[row_counts >= _MIN_CHUNK_FREQUENCY]
        yield pa.record_batch(
            {
                "is_row": np.zeros(len(row_counts), bool),
                "id": keys[starts].view(np.int64),
                "n": row_counts,
            }
        )


def _find_hot_keys(
    counts_df: DataFrame, scratch: Scratch
) -> tuple[pa.Array, np.ndarray]:
    """Return the hot keys and their frequencies, using a log-scale histogram to keep at most ``MAX_HOT_KEYS``."""
    frequent_df = (
        counts_df.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= HOT_DOCUMENTS)
    )
    binned_df = scratch.save(frequent_df.withColumn("grade", floor(16 * log2("n"))))
    histogram = sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(n_keys for _, n_keys in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= MAX_HOT_KEYS
    ]
    hot_table = binned_df.filter(col("grade").isin(top_bins)).toArrow()
    return (
        pa.array(hot_table["id"].to_numpy().view(np.uint64)),
        hot_table["n"].to_numpy(),
    )


def _emit_key_records(
    batches: Batches, extract_keys: KeyExtractor, hot_keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        keys, sizes = sort_unique_segments(*extract_keys(chunk["text"]))
        row_keys = np.repeat(chunk["row_key"].to_numpy(), sizes)
        is_hot = pc.is_in(keys, hot_keys).to_numpy(zero_copy_only=False)
        keys[is_hot] ^= mix64(row_keys[is_hot])
        yield pa.record_batch([keys, row_keys, is_hot], _RECORD_SCHEMA)


def _count_shared_keys(
    bucket: pa.RecordBatch, hot_keys: pa.Array, hot_frequencies: np.ndarray
) -> pa.RecordBatch:
    keys = bucket["key"].to_numpy().copy()
    row_keys = bucket["row_key"].to_numpy()
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    frequencies = np.empty(len(keys), np.int64)
    frequencies[order] = np.repeat(lengths, lengths)

    is_hot = bucket["hot"].to_numpy(zero_copy_only=False)
    keys[is_hot] ^= mix64(row_keys[is_hot])
    frequencies[is_hot] = hot_frequencies[
        pc.index_in(keys[is_hot], hot_keys).to_numpy()
    ]
    is_shared = frequencies > 1
    return pa.record_batch(
        [keys[is_shared], row_keys[is_shared], frequencies[is_shared]],
        _FREQUENCY_SCHEMA,
    )


def _group_keys_by_row(bucket: pa.RecordBatch) -> pa.RecordBatch:
    keys, row_keys, frequencies = (column.to_numpy() for column in bucket.columns)
    order = np.lexsort((keys, row_keys))
    starts, lengths = find_runs(row_keys[order])
    return pa.record_batch(
        {
            "row_key": row_keys[order[starts]],
            "keys": to_list_array(keys[order].view(np.int64), lengths),
            "frequencies": to_list_array(frequencies[order], lengths),
        }
    )
