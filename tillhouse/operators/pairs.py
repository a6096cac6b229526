"""Generate pairs within groups, using bounded-size chunks to spread the work evenly across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_set, count, explode, pmod, xxhash64

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import repartition_for_explode

# Approximate number of group members collected into one array.
CHUNK_SIZE = 256


def with_chunk_counts(
    df: DataFrame, group_cols: Sequence[str], chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Add a ``chunks`` column with the number of chunks required for each row's group."""
    large_groups = (
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / chunk_size).alias("chunks"))
        .filter(col("chunks") > 1)
    )
    return lookup_join(df, large_groups, group_cols).fillna({"chunks": 1})


def collect_chunks(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return one row per group and ``chunk``, with an array of its distinct ``members``.

    The input needs a ``chunks`` column unless the caller guarantees that every group fits in a single chunk.
    """
    chunk_cols = (
        ["chunks", pmod(xxhash64(member_col), "chunks").alias("chunk")]
        if is_chunked(df)
        else []
    )
    return df.groupBy(*group_cols, *chunk_cols).agg(
        collect_set(member_col).alias("members")
    )


def is_chunked(df: DataFrame) -> bool:
    """Return whether groups may span multiple chunks."""
    return "chunks" in df.columns


def explode_pairs(chunk_pairs: DataFrame) -> DataFrame:
    """Explode each row's ``members`` and ``others`` arrays into all pairs where ``member`` < ``other``."""
    members = chunk_pairs.withColumn("member", explode("members")).drop("members")
    return (
        members.withColumn("other", explode("others"))
        .drop("others")
        .filter(col("member") < col("other"))
    )


def generate_group_pairs(chunks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Generate all within-group pairs where ``member`` < ``other`` from the output of ``collect_chunks``."""
    self_pairs = chunks.withColumn("others", col("members"))
    if not is_chunked(chunks):
        return explode_pairs(self_pairs)
    split_groups = chunks.filter(col("chunks") > 1)
    other_chunks = split_groups.select(
        *group_cols, col("chunk").alias("other_chunk"), col("members").alias("others")
    )
    chunk_pairs = repartition_for_explode(
        repartition_for_explode(split_groups, *group_cols, "chunk").join(
            other_chunks, list(group_cols)
        ),
        *group_cols,
        "chunk",
        "other_chunk",
    )
    return explode_pairs(
        self_pairs.filter(col("chunks") == 1)
        .unionByName(chunk_pairs.drop("other_chunk"))
        .drop("chunk")
    )
