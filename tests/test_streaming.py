"""Test that streaming results are independent of arrival order, micro-batch boundaries and intermediate failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.odd_shop import LOAD_TIMES, generate_edge_case_tables
from tests.support import (
    to_multiset,
    write_raw_files,
    failing_to_publish,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
    write_partial_tables,
    write_tables,
)
from tillhouse import plans, streaming
from tillhouse.jobs import load_reference_sql
from tillhouse.plans.staged import quarantine_table
from tillhouse.schema import FEEDS, LOAD_TIME
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, open_source
from tillhouse.streaming.runner import Inputs, run_stream
from tillhouse.streaming.state import log_table_name, remembering

STREAM_SOURCE_TABLES = ["landing_files", *(feed.staging_table for feed in FEEDS)]
# Each streaming job, paired with a table whose write is forced to fail after other tables have committed the batch.
STREAMS = [
    (streaming.stream_landing_ingest, "stg_order_data"),
    (streaming.stream_customer_scd2, "live_customer_dim"),
    (streaming.stream_order_fact_upsert, "order_fact"),
    (streaming.stream_order_items_upsert, "rejected_order_item_rows"),
    (streaming.stream_revenue_per_customer, "live_revenue_per_customer"),
    (streaming.stream_inventory_value, "live_inventory_value"),
    (streaming.stream_order_status_counts, "live_order_status_counts"),
    (streaming.stream_orders_match_items, "order_line_matches"),
    (streaming.stream_stockout_alerts, "stockout_alerts"),
]


@pytest.mark.parametrize(
    ("job", "table"), STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_handles_late_data_and_recovers_from_mid_batch_failure(
    spark, tmp_path, target, warehouse, job, table
):
    tables = generate_edge_case_tables()
    source = write_tables(
        tmp_path,
        {
            name: rows
            for name, rows in tables.items()
            if name not in STREAM_SOURCE_TABLES
        },
    )
    input_batches = [
        {name: tables[name][offset::3] for name in STREAM_SOURCE_TABLES}
        for offset in range(3)
    ]

    write_tables(source, input_batches[0])
    assert to_multiset(job(spark, source, target)) == to_multiset(
        run_sql(source, load_reference_sql(job))
    )
    for input_batch in input_batches[1:]:
        write_tables(source, input_batch)
    with failing_to_publish(table), pytest.raises(StreamingQueryException):
        job(spark, source, target, files_per_batch=1)
    assert to_multiset(job(spark, source, target, files_per_batch=1)) == to_multiset(
        run_sql(source, load_reference_sql(job))
    )

    for feed in filter(lambda feed: warehouse.exists(quarantine_table(feed)), FEEDS):
        rows_with_missing_key = [
            row
            for row in tables[feed.staging_table]
            if {None, "nan"} & set(row[: len(feed.key)])
        ]
        assert to_multiset(
            warehouse.read(quarantine_table(feed)).drop("reason")
        ) == to_multiset(rows_with_missing_key)
    if warehouse.exists("order_fact"):
        new_ids = to_multiset(
            warehouse.read("order_fact").select("order_fact_id")
        ) - to_multiset(row[:1] for row in tables["order_fact"])
        assert new_ids == to_multiset(
            (str(42 + offset),) for offset in range(new_ids.total())
        )


def test_ingested_files_are_staged_once_and_feed_downstream_streams(
    spark, odd, tmp_path, target, warehouse
):
    files = generate_edge_case_tables()["landing_files"]
    for input_batch in (files[:12] + files[:3], files[8:]):
        streaming.stream_landing_ingest(
            spark, write_tables(tmp_path, {"landing_files": input_batch}), target
        )
        counts_df = streaming.stream_order_status_counts(spark, target, target)

    staged_df = warehouse.read("stg_order_data")
    assert to_multiset(staged_df.drop(LOAD_TIME)) == to_multiset(
        plans.load_staging_orders(spark, odd).drop(LOAD_TIME)
    )
    reference_source = write_tables(
        tmp_path / "copy", {"stg_order_data": collect_rows(staged_df)}
    )
    assert to_multiset(counts_df) == to_multiset(
        run_sql(
            reference_source, load_reference_sql(streaming.stream_order_status_counts)
        )
    )


def test_polling_stream_processes_new_files_until_stopped(
    spark, tmp_path, target, warehouse
):
    def write_inventory(quantity, load_time):
        return write_tables(
            tmp_path, {"stg_inventory_data": [("S1", "P1", quantity, "L1", load_time)]}
        )

    def wait_for_alert(alert):
        deadline = time.monotonic() + 120
        while not (
            warehouse.exists("stockout_alerts")
            and collect_rows(warehouse.read("stockout_alerts")) == [alert]
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.3)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streaming.stream_stockout_alerts,
            spark,
            write_inventory(0, LOAD_TIMES[0]),
            target,
            poll_seconds=1,
        )
        try:
            wait_for_alert(("S1", "P1", LOAD_TIMES[0], None, 1))
            write_inventory(5, LOAD_TIMES[1])
            wait_for_alert(("S1", "P1", LOAD_TIMES[0], LOAD_TIMES[1], 1))
        finally:
            for query in spark.streams.active:
                query.stop()


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, odd, warehouse):
    def assert_adaptive_plan(batch_df, batch):
        assert "AdaptiveSparkPlan" in get_executed_plan(batch_df.distinct())

    run_stream(
        "check",
        Inputs(open_source(spark, odd), ["stg_order_data"]),
        warehouse,
        [assert_adaptive_plan],
    )


def test_stream_reads_only_published_rows_exactly_once(
    spark, tmp_path, target, warehouse
):
    def load_customers(records, load_index):
        plans.load_staging_customers(
            spark,
            target,
            target,
            write_raw_files(tmp_path / str(load_index), customer=records),
            LOAD_TIMES[load_index],
        )

    def stream_customer_ids():
        return sorted(
            collect_rows(
                streaming.stream_customer_scd2(spark, target, target).select(
                    "customer_id"
                )
            )
        )

    load_customers("ok", 0)
    with failing_to_publish("stg_customer_data"), pytest.raises(OSError):
        load_customers("ghost\n,keyless", 1)
    assert stream_customer_ids() == [("ok",)]
    load_customers("retried\n,keyless", 2)
    load_customers("next\n,nameless", 3)
    plans.compact_tables(spark, target, ["stg_customer_data"])
    assert stream_customer_ids() == [("next",), ("ok",), ("retried",)]
    assert to_multiset(
        warehouse.read("rejected_customer_rows").select("customer_name")
    ) == to_multiset([("keyless",), ("nameless",)])


def test_polling_stream_reads_writes_from_other_jobs(
    spark, tmp_path, target, warehouse
):
    def load_customer(customer_id):
        plans.load_staging_customers(
            spark,
            target,
            target,
            write_raw_files(tmp_path / customer_id, customer=customer_id),
        )

    def process_batch(batch_df, batch):
        seen_ids.extend(row.customer_id for row in batch_df.collect())
        if seen_ids == ["first"]:
            load_customer("second")
        else:
            raise RuntimeError("made-up failure that ends the stream")

    seen_ids = []
    load_customer("first")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_stream(
            "follow",
            Inputs(warehouse, ["stg_customer_data"]),
            warehouse,
            [process_batch],
            poll_seconds=1,
        )
    assert seen_ids == ["first", "second"]


def test_single_key_batch_avoids_full_scan_of_event_log(spark, warehouse, monkeypatch):
    def log_batch_and_get_history(batch_id, keys_df):
        events_df = keys_df.withColumn("batch", lit(batch_id))
        with remembering(
            warehouse,
            "table",
            events_df,
            ["id"],
            lambda df: df,
            Batch("test", batch_id),
        ) as (_, history_df):
            return sorted(collect_rows(history_df))

    def count_scanned_rows(df):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(
            leaves.apply(n).metrics().apply("numOutputRows").value()
            for n in range(leaves.size())
        )

    log_batch_and_get_history(0, spark.range(1_000_000).repartition(3, "id"))
    for batch_id in range(1, 7):
        log_batch_and_get_history(batch_id, spark.range(500_000, 500_002))
        assert len(warehouse.paths(log_table_name("table"))) <= 4

    scanned_row_counts = []
    original_save = Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: scanned_row_counts.append(count_scanned_rows(df))
        or original_save(scratch, df),
    )
    assert log_batch_and_get_history(7, spark.range(500_000, 500_001)) == [
        (500_000, batch_id) for batch_id in range(7)
    ]
    assert (
        sum(scanned_row_counts) < 30_000
        and len(warehouse.paths(log_table_name("table"))) == 2
    )


def test_single_order_batch_rewrites_one_order_items_file(
    spark, tmp_path, target, warehouse
):
    def upsert_and_list_files(*lines):
        source = write_partial_tables(
            tmp_path, stg_order_item_data=[f"order_id product_id {LOAD_TIME}", *lines]
        )
        return set(
            streaming.stream_order_items_upsert(spark, source, target).inputFiles()
        )

    multi_file_conf = {
        "spark.sql.shuffle.partitions": "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_file_conf):
        files_before = upsert_and_list_files(
            *[
                (f"SO{order:04}", f"P{n}", LOAD_TIMES[0])
                for order in range(1000)
                for n in range(20)
            ]
        )
    files_after = upsert_and_list_files(
        *[("SO0000", f"P{n}", LOAD_TIMES[1]) for n in range(20)]
    )
    assert (len(files_before), len(files_before - files_after)) == (10, 1)


def test_source_table_compaction_does_not_reprocess_rows(
    spark, tmp_path, target, warehouse
):
    source = write_partial_tables(
        tmp_path / "shop [1]",
        stg_customer_data=[f"customer_id {LOAD_TIME}", (None, LOAD_TIMES[0])],
    )
    streaming.stream_customer_scd2(spark, source, target)
    plans.compact_tables(spark, source, ["stg_customer_data"])
    plans.load_staging_customers(
        spark, source, source, write_raw_files(tmp_path / "raw", customer="1")
    )
    assert collect_rows(
        streaming.stream_customer_scd2(spark, source, target).select("customer_id")
    ) == [("1",)]
    assert warehouse.read("rejected_customer_rows").count() == 1
