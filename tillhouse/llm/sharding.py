"""Shuffle a corpus into shards with a keyed permutation of its row numbers, using only built-in Spark functions.

The permutation is a Feistel network over a rectangular domain slightly larger than the row count (Black and Rogaway,
2002). Out-of-range values are permuted again until they are in range (cycle walking). The seed and the row count are
therefore enough to map a row to its slot, and a slot back to its row.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    CorpusScratch,
    join_to_documents,
    text_hash,
    select_texts,
)
from tillhouse.operators.running import with_row_number

NUM_SHARDS = 40
# Bytes per record in addition to the text, for the id and the length.
RECORD_OVERHEAD = 16
_DOUBLE_ROUNDS = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 to ``size - 1``, implemented as column expressions."""

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walked(index, self._encrypted)

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walked(position, self._decrypted)

    @property
    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size, 1) - 1) + 1
        return height, -(-max(self.size, 1) // height)

    def _walked(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        def cycle_walk(position: Column) -> Column:
            # Cycle walking never revisits a value, so the number of out-of-range values bounds the number of steps.
            steps = array_repeat(lit(0), math.prod(self._sides) - self.size)
            final_position = aggregate(
                steps,
                position,
                lambda acc, _: when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return when(position < self.size, position).otherwise(final_position)

        return transform(array(permute(value.cast("long"))), cycle_walk)[0]

    def _encrypted(self, value: Column) -> Column:
        return self._network(value, range(2 * _DOUBLE_ROUNDS), 1)

    def _decrypted(self, value: Column) -> Column:
        return self._network(value, range(2 * _DOUBLE_ROUNDS)[::-1], -1)

    def _network(self, value: Column, rounds: range, sign: int) -> Column:
        """Apply the Feistel rounds, alternately shifting the row by a hash of the column and vice versa."""
        height, width = self._sides

        def apply_round(cell: Column, round_idx: Column) -> Column:
            row = call_function("div", cell, lit(width))
            column = cell % width

            def shift(half: Column, other_half: Column, modulus: int) -> Column:
                return pmod(
                    half
                    + sign
                    * pmod(
                        xxhash64(lit(self.seed), round_idx, other_half), lit(modulus)
                    ),
                    lit(modulus),
                )

            row_shifted = shift(row, column, height) * width + column
            return when(round_idx % 2 == 0, row_shifted).otherwise(
                row * width + shift(column, row, width)
            )

        return aggregate(array(*map(lit, rounds)), value, apply_round)


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``row_number``, ``shard`` and ``slot``.

    Rows are numbered from 0 by id (nulls first) and then by text hash, so the result is independent of input
    partitioning. The permuted row numbers are assigned to shards round-robin: shard row counts differ by at most
    one, and each shard's slots are contiguous from 0. No text is shuffled.

    ``size`` is the text's length in UTF-8 bytes plus ``RECORD_OVERHEAD``; null text is treated as empty. Duplicate
    rows each get their own slot. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    records_df = select_texts(docs).select(
        "doc_id",
        text_hash().alias("text_hash"),
        (octet_length("text").cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    with CorpusScratch(docs.sparkSession) as scratch:
        # Materialize first, because range partitioning reads its input twice. The tiebreaker lets identical rows be
        # split across partitions.
        saved_df = scratch.save(
            records_df.withColumn("tie", monotonically_increasing_id())
        )
        numbered_df = with_row_number(
            saved_df,
            "row_number",
            CorpusScratch(docs.sparkSession),
            ["doc_id", "text_hash", "tie"],
        )
    zero_based_df = numbered_df.withColumn("row_number", col("row_number") - 1)
    permuted_df = zero_based_df.withColumn(
        "place",
        FeistelPermutation(numbered_df.count(), seed).forward(col("row_number")),
    )
    shard_columns = {
        "shard": (col("place") % shards).cast("int"),
        "slot": expr(f"place div {shards}"),
    }
    return permuted_df.withColumns(shard_columns).drop("place", "tie")


def write_shards(
    docs: DataFrame, path: str, shards: int = NUM_SHARDS, seed: int = 0
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to the new directory ``path``, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    assignments_df = assign_shards(docs, shards, seed)
    joined_df = join_to_documents(
        select_texts(docs).distinct(), assignments_df, "inner", "place"
    )
    records_df = joined_df.select("place.shard", "place.slot", "doc_id", "text")
    records_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
