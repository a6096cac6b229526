"""Test the Feistel permutation, shard balance and shard output files."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import to_multiset, get_executed_plan, collect_rows
from tillhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards

ROWS = edge_case_rows() + [(n, f"text {n}") for n in range(311)]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 101, 1024, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted = spark.range(size).withColumn("place", permutation.forward(col("id")))
    ids, permuted, restored_ids = zip(
        *collect_rows(permuted.withColumn("back", permutation.backward(col("place"))))
    )
    assert sorted(permuted) == list(range(size)) and restored_ids == ids
    assert size < 1000 or abs(np.corrcoef(ids, permuted)[0, 1]) < 0.1


def test_shards_are_balanced_with_contiguous_slots(spark):
    sharded_df = assign_shards(create_documents_df(spark, ROWS), shards=7)
    assert "Python" not in get_executed_plan(
        sharded_df
    ) and "Arrow" not in get_executed_plan(sharded_df)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(expected)
    assert to_multiset(sharded_df.select("slot", "shard")) == to_multiset(
        divmod(position, 7) for position in range(len(ROWS))
    )


def test_shard_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    baseline = to_multiset(assign_shards(create_documents_df(spark, ROWS)))
    assert (
        to_multiset(
            assign_shards(create_documents_df(spark, ROWS[::-1]).repartition(5))
        )
        == baseline
    )
    assert (
        to_multiset(assign_shards(create_documents_df(spark, ROWS), seed=1)) != baseline
    )


def test_empty_input(spark):
    assert collect_rows(assign_shards(create_documents_df(spark, []))) == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(create_documents_df(spark, ROWS), str(tmp_path / "shards"), shards=2)
    shards = defaultdict(list)
    for file in sorted(tmp_path.glob("shards/*/*.parquet")):
        shards[file.parent.name] += collect_rows(pq.ParquetFile(file).read())
    assert [[row[0] for row in rows] for rows in shards.values()] == [
        list(range(166)),
        list(range(165)),
    ]
    assert to_multiset(
        row[1:] for rows in shards.values() for row in rows
    ) == to_multiset((doc_id, text or "") for doc_id, text in ROWS)
