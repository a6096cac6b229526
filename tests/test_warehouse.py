from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.support import to_multiset, create_df, get_executed_plan, collect_rows
from tillhouse.operators.joins import anti_join
from tillhouse.operators.upsert import upsert
from tillhouse.plans import compact_tables
from tillhouse.plans.staged import append_to_side_table
from tillhouse.sources.scratch import Scratch, new_scratch_path
from tillhouse.sources.warehouse import Batch, Warehouse, open_target


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def create_orders_df(spark, **days):
    rows = [
        (order_id, day and datetime(2024, 6, day)) for order_id, day in days.items()
    ]
    return create_df(spark, rows, "order_id string, order_date timestamp_ntz")


def merge_orders(warehouse, **days):
    changes_df = create_orders_df(warehouse.spark, **days)
    warehouse.merge(
        "order_fact",
        changes_df,
        ["order_id"],
        lambda existing_df, updates_df: upsert(existing_df, updates_df, ["order_id"]),
    )


def files_per_day(warehouse):
    return {
        file.split("order_day=")[1].split("/")[0]: file
        for file in warehouse.read("order_fact").inputFiles()
    }


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table order_fact"):
        warehouse.read("order_fact")


def test_optimizer_eliminates_joins_with_empty_table(spark, warehouse):
    warehouse.create("numbers", spark.range(0).schema)
    empty_df = warehouse.read("numbers")
    non_empty_df = spark.range(3)
    assert "Join" not in get_executed_plan(
        anti_join(empty_df, non_empty_df).union(anti_join(non_empty_df, empty_df))
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df, Batch("broken"))
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 1, 2]
    assert not warehouse.took("numbers", Batch("broken"))


def test_snapshot_remains_readable_after_table_is_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.withColumn("id", col("id") + 10))
    assert (
        collect_sorted_ids(snapshot_df),
        collect_sorted_ids(warehouse.read("numbers")),
    ) == ([0, 1, 2], [10, 11, 12])


def test_batch_writes_are_idempotent(spark, warehouse):
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        warehouse.append(
            "numbers",
            spark.range(batch_id, batch_id + 1, 1, 1),
            Batch("stream", batch_id),
        )
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 1, 2, 3, 4]
    assert collect_sorted_ids(warehouse.read("numbers", before=Batch("stream", 3))) == [
        0,
        1,
        2,
    ]
    for _ in range(2):
        warehouse.fold(
            "numbers",
            lambda recent_df: recent_df.select((col("id") * 10).alias("id")),
            Batch("fold"),
            keep=3,
        )
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 1, 2, 30, 40]


def test_side_table_append_allows_extra_and_missing_columns(spark, warehouse):
    for df in (
        spark.range(1),
        spark.range(1, 2).withColumn("channel", lit("web")),
        spark.range(3),
    ):
        append_to_side_table(warehouse, "side", df)
    assert to_multiset(warehouse.read("side")) == to_multiset(
        [(0, None), (1, "web"), (2, None)]
    )


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))

    def simulate_concurrent_append(existing_df):
        warehouse.append("numbers", spark.range(5, 6))
        return existing_df

    with pytest.raises(FileExistsError):
        warehouse.rewrite("numbers", spark.range(1), simulate_concurrent_append)
    assert collect_sorted_ids(warehouse.read("numbers")) == [0, 5]


def test_merge_rewrites_only_partitions_with_matching_keys(spark, warehouse):
    warehouse.replace("order_fact", create_orders_df(spark, a=1, b=2, c=3, d=3, e=None))
    files_before = files_per_day(warehouse)
    merge_orders(warehouse, b=4, c=5)
    merge_orders(warehouse, e=6, f=None)
    files_after = files_per_day(warehouse)
    assert files_after["2024-06-01"] == files_before["2024-06-01"]
    assert files_after["2024-06-03"] != files_before["2024-06-03"]
    assert "2024-06-02" not in files_after
    assert to_multiset(warehouse.read("order_fact")) == to_multiset(
        create_orders_df(spark, a=1, b=4, c=5, d=3, e=6, f=None)
    )
    unused_files = {
        file.split("/run=")[1] for file in warehouse.unused_files("order_fact")
    }
    assert unused_files == {
        file.split("/run=")[1]
        for file in set(files_before.values()) - set(files_after.values())
    }


def test_order_day_filter_prunes_partitions(spark, warehouse):
    warehouse.replace("order_fact", create_orders_df(spark, a=1, b=2))
    filtered_df = warehouse.read(
        "order_fact", where=col("order_day") == date(2024, 6, 2)
    )
    assert collect_rows(filtered_df) == [("b", datetime(2024, 6, 2))]
    assert "PartitionFilters: [isnotnull(order_day" in get_executed_plan(filtered_df)


def test_target_inherits_source_data_without_modifying_source(
    spark, warehouse, tmp_path
):
    warehouse.replace("numbers", spark.range(2))
    target_warehouse = open_target(
        spark, warehouse.root, str(tmp_path / "trial [1] {a,b}")
    )
    target_warehouse.append("numbers", spark.range(2, 3))
    target_warehouse.append("numbers", spark.range(3, 4))
    assert (
        collect_sorted_ids(warehouse.read("numbers")),
        collect_sorted_ids(target_warehouse.read("numbers")),
    ) == ([0, 1], [0, 1, 2, 3])


def test_compaction_preserves_rows_and_committed_batches(spark, warehouse):
    for batch_id in range(3):
        warehouse.append(
            "numbers",
            spark.range(batch_id, batch_id + 1, 1, 1),
            Batch("stream", batch_id),
        )
    assert collect_rows(compact_tables(spark, warehouse.root, ["numbers"])) == [
        ("numbers", 3)
    ]
    compacted_df = Warehouse(spark, warehouse.root).read("numbers")
    assert (collect_sorted_ids(compacted_df), len(compacted_df.inputFiles())) == (
        [0, 1, 2],
        1,
    )
    assert warehouse.took("numbers", Batch("stream", 2))


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).save(spark.range(2))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.save(spark.range(2)).inputFiles()[0].removeprefix("file:")
        ).resolve()
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert collect_sorted_ids(retained_df) == [0, 1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}))
