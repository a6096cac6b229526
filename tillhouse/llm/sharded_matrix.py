"""A distributed matrix too large for one machine, stored as a table of ``shard`` and row ``values`` packed as doubles.

A row is addressed by its shard and its *slot* (index) within that shard. Tasks fetch and update many rows of a shard
at once, so Spark shuffles a few large records instead of one per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches

# ``sums`` holds the shard's column sums.
SHARD_SCHEMA = "shard int, values binary, sums array<double>"
UPDATE_SCHEMA = "shard int, slots array<int>, values binary"


def iter_records(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield each record in the batches without copying."""
    for batch in batches:
        yield from batch.to_struct_array()
    arrays.release_memory()


def pack_array(values: np.ndarray) -> pa.Array:
    """Serialize the values into a single-element Arrow binary array."""
    return pa.array([values.tobytes()], pa.binary())


def unpack_array(field: pa.BinaryScalar, dtype: type | str) -> np.ndarray:
    """Deserialize bytes written by ``pack_array`` into a one-dimensional array."""
    return np.frombuffer(field.as_buffer(), dtype)


def list_to_numpy(field: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list that contains no nulls to a NumPy array."""
    return field.values.to_numpy(zero_copy_only=False)


def make_shard_record(shard: int, values: np.ndarray) -> pa.RecordBatch:
    """Build a ``SHARD_SCHEMA`` record."""
    sums = [values.sum(axis=0)]
    return pa.record_batch(
        {"shard": np.int32([shard]), "values": pack_array(values), "sums": sums}
    )


def make_update_record(
    shard: int, slots: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build an ``UPDATE_SCHEMA`` record of single-precision values to add at ``slots``, which must be distinct."""
    is_nonzero = values.any(axis=1)
    slots = arrays.to_list_array(slots[is_nonzero].astype(np.int32), [is_nonzero.sum()])
    values = values[is_nonzero].astype(np.float32)
    return pa.record_batch(
        {"shard": np.int32([shard]), "slots": slots, "values": pack_array(values)}
    )


def sum_updates(
    updates: DataFrame, width: int, onto: DataFrame | None = None
) -> DataFrame:
    """Sum the updates and the optional base matrix ``onto``. Each shard extends to the highest slot written."""

    def sum_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, records in groupby(
            iter_records(batches), lambda record: record["shard"].as_py()
        ):
            total = np.zeros((0, width))
            for record in records:
                is_update = record["slots"].is_valid
                values = unpack_array(
                    record["values"], np.float32 if is_update else np.float64
                ).reshape(-1, width)
                slots = (
                    list_to_numpy(record["slots"])
                    if is_update
                    else np.arange(len(values))
                )
                if (n_missing := slots.max(initial=-1) + 1 - len(total)) > 0:
                    total = np.pad(total, [(0, n_missing), (0, 0)])
                total[slots] += values
            yield make_shard_record(shard, total)

    if onto is not None:
        updates = updates.unionByName(onto.drop("sums"), allowMissingColumns=True)
    return (
        updates.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(sum_by_shard, SHARD_SCHEMA)
    )


def fetch_slots(
    matrix: DataFrame, requests: DataFrame, width: int, dtype: type
) -> DataFrame:
    """Return each request (``group``, ``shard``, ``slots``, ``codes``) with its slots' ``values`` as ``dtype``."""

    def serve_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard_rows = None
        for batch in batches:
            for i, record in enumerate(batch.to_struct_array()):
                if record["values"].is_valid:
                    shard_rows = (
                        unpack_array(record["values"], np.float64)
                        .reshape(-1, width)
                        .astype(dtype)
                    )
                else:
                    request = batch.slice(i, 1).drop_columns("values")
                    yield request.append_column(
                        "values", pack_array(shard_rows[list_to_numpy(record["slots"])])
                    )
        arrays.release_memory()

    combined_df = requests.select("group", "shard", "slots", "codes").unionByName(
        matrix.drop("sums"), True
    )
    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("group")
    )
    return sorted_df.mapInArrow(
        serve_requests,
        "group long, shard int, slots array<int>, codes array<int>, values binary",
    )
