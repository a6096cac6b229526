"""Hash-partition large numbers of tiny records, such as one per word in a corpus.

As individual Spark rows, they would take several times their size and dominate job runtime. Instead, each task packs
the records for a bucket into one compressed row, and Spark shuffles the packed rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillhouse.llm.arrays import Batches, release_memory, find_runs, mix64
from tillhouse.session import get_shuffle_partitions

PACKED_SCHEMA = "bucket int, records binary"

# Upper bound on the average bucket size in bytes. A task holds one bucket in memory at a time.
BUCKET_BYTES = 16 << 20
# Above this many buckets, records are shuffled in multiple stages so that each packed row still holds many records.
FAN_OUT = 1 << 14
# Minimum bytes that a task buffers per destination bucket before packing.
_ROW_BYTES = 2 << 10


def bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of buckets needed for ``total_bytes``, as a multiple of the shuffle partition count."""
    return get_shuffle_partitions(spark) * max(
        1, math.ceil(total_bytes / BUCKET_BYTES / get_shuffle_partitions(spark))
    )


class BucketSpec(NamedTuple):
    """Hash partitioning of records with ``schema`` into ``size`` buckets on the 64-bit column ``key``."""

    schema: pa.Schema
    key: str
    size: int

    @property
    def levels(self) -> list[int]:
        """The bucket count at each stage: 1 initially, then the count after each shuffle."""
        num_shuffles = max(1, math.ceil(math.log(self.size, FAN_OUT)))
        return [
            *(
                math.ceil(self.size ** (stage / num_shuffles))
                for stage in range(num_shuffles)
            ),
            self.size,
        ]


def pack_records(batches: Batches, spec: BucketSpec) -> Iterator[pa.RecordBatch]:
    """Pack records into ``PACKED_SCHEMA`` rows. Runs inside a task."""
    return _pack_batches(batches, spec, *spec.levels[:2])


def map_buckets(
    packed: DataFrame, spec: BucketSpec, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Shuffle the packed rows and apply ``func`` to each partition, passing one batch per non-empty bucket."""
    num_partitions = get_shuffle_partitions(packed.sparkSession)
    for coarse, fine in pairwise(spec.levels[1:]):
        packed = _split_coarse_buckets(packed, spec, coarse, fine)

    def iter_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_unpack_batches(batches, spec), itemgetter(0)):
            yield pa.concat_batches([records for _, records in group])
        release_memory()

    partitioned = packed.repartitionById(
        num_partitions, col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(lambda batches: func(iter_buckets(batches)), schema)


def _split_coarse_buckets(
    packed: DataFrame, spec: BucketSpec, coarse: int, fine: int
) -> DataFrame:
    def repack(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _pack_batches(
            (records for _, records in _unpack_batches(batches, spec)),
            spec,
            coarse,
            fine,
        )

    # A coarse bucket is too large for one task, but its parts can be split independently. Salt by source partition ID
    # to stay deterministic: a retried task emits the same records but may pack them into different rows.
    num_partitions = get_shuffle_partitions(packed.sparkSession)
    salted = packed.withColumn(
        "part", spark_partition_id() % math.ceil(4 * num_partitions / coarse)
    )
    return (
        salted.repartition(num_partitions, "bucket", "part")
        .sortWithinPartitions("bucket")
        .mapInArrow(repack, PACKED_SCHEMA)
    )


def _pack_batches(
    batches: Batches, spec: BucketSpec, coarse: int, fine: int
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    min_bytes = max(BUCKET_BYTES // 2, _ROW_BYTES * fine // coarse)
    for records in _coalesce_batches(
        (batch.cast(spec.schema) for batch in batches if batch.num_rows), min_bytes
    ):
        key_hashes = mix64(records[spec.key].to_numpy()) >> np.uint64(32)
        bucket_ids = (key_hashes * np.uint64(fine) >> np.uint64(32)).astype(
            np.min_scalar_type(fine)
        )
        sort_indices = np.argsort(bucket_ids, kind="stable")
        records, bucket_ids = records.take(sort_indices), bucket_ids[sort_indices]
        starts, lengths = find_runs(bucket_ids)
        payloads = [
            compressor.compress(records.slice(*run).serialize())
            for run in zip(starts, lengths)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[starts].astype(np.int32),
                "records": pa.array(payloads, pa.binary()),
            }
        )


def _unpack_batches(
    batches: Batches, spec: BucketSpec
) -> Iterator[tuple[int, pa.RecordBatch]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for bucket_id, payload in zip(batch["bucket"].to_pylist(), batch["records"]):
            yield bucket_id, pa.ipc.read_record_batch(
                decompressor.decompress(payload.as_buffer()), spec.schema
            )


def _coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Merge batches until each has at least ``min_bytes`` bytes. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)
