"""Tests for load job outputs, idempotency, and resuming after a stop or failure."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tests.odd_shop import LOAD_TIMES, generate_edge_case_tables
from tests.support import (
    to_multiset,
    write_raw_files,
    failing_to_publish,
    create_df,
    collect_rows,
    run_sql,
    write_partial_tables,
    write_tables,
)
from tillhouse import history, plans, quality, reports, streaming
from tillhouse.functions.dates import to_calendar_date
from tillhouse.jobs import load_reference_sql
from tillhouse.plans.batch import BatchOvertaken, RunStopped, apply_loads
from tillhouse.plans.staged import AmbiguousLoadError, quarantine_table
from tillhouse.plans.staging import BatchReusedError
from tillhouse.plans.tables import create_missing_tables
from tillhouse.plans.values import append_all_values, read_value_dims
from tillhouse.schema import (
    CUSTOMER,
    FEEDS,
    INVENTORY,
    LOAD_TIME,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.warehouse import open_target


def snapshot_tables(warehouse):
    """Return the rows of every warehouse table, excluding the non-deterministic order_fact_id."""
    return {
        name: to_multiset(warehouse.read(name).drop("order_fact_id"))
        for name in WAREHOUSE_TABLES
    }


def paths(warehouse):
    return {name: warehouse.paths(name) for name in WAREHOUSE_TABLES}


def rows_with_missing_key(feed):
    return [
        row
        for row in generate_edge_case_tables()[feed.staging_table]
        if {None, "nan"} & set(row[: len(feed.key)])
    ]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (plans.customer_dim_scd2, CUSTOMER),
        (plans.customer_dim_history_replay, CUSTOMER),
        (plans.product_dim_upsert, PRODUCT),
        (plans.order_fact_upsert, ORDER),
        (plans.order_items_fact_upsert, ORDER_ITEM),
        (plans.inventory_fact_upsert, INVENTORY),
    ],
)
def test_merge_quarantines_rows_with_missing_key_and_is_idempotent(
    spark, odd, target, warehouse, job, feed
):
    assert (
        to_multiset(job(spark, odd, target))
        == to_multiset(job(spark, odd, target))
        == to_multiset(warehouse.read(feed.stored_table))
    )
    assert to_multiset(warehouse.read(quarantine_table(feed))) == to_multiset(
        (*row, "incomplete key") for row in rows_with_missing_key(feed)
    )


def test_order_upsert_applies_staged_values_and_preserves_other_data(spark, odd):
    stored = generate_edge_case_tables()["order_fact"]
    merged = collect_rows(plans.order_fact_upsert(spark, odd))
    resolved = {
        row[0]: row[:-1]
        for row in collect_rows(
            run_sql(odd, load_reference_sql(streaming.stream_order_fact_upsert))
        )
    }
    new_ids = resolved.keys() - {row[1] for row in stored}
    updated = [(row[0], *resolved.get(row[1], row[1:11]), *row[11:]) for row in stored]
    assert to_multiset(row for row in merged if row[1] not in new_ids) == to_multiset(
        updated
    )
    inserted = [row for row in merged if row[1] in new_ids]
    assert to_multiset(row[1:] for row in inserted) == to_multiset(
        (*resolved[order_id], None, None, None) for order_id in new_ids
    )
    assert new_ids and {row[0] for row in inserted} == {
        str(42 + offset) for offset in range(len(new_ids))
    }


def test_strict_dates_fails_without_writing_order_fact(spark, odd, target, warehouse):
    with pytest.raises(PySparkException, match="not a M/D/YYYY date"):
        plans.order_fact_upsert(spark, odd, target, strict_dates=True)
    assert not warehouse.exists("order_fact")


def test_strict_keys_rejects_ambiguous_batch(spark, odd, target, warehouse):
    with pytest.raises(AmbiguousLoadError):
        plans.warehouse_batch_run(spark, odd, target, strict_keys=True)
    assert not any(map(warehouse.exists, WAREHOUSE_TABLES))


def test_incomplete_batch_does_not_apply_rows_from_later_load(
    spark, odd, target, warehouse
):
    with failing_to_publish("customer_dim", "customer_dim"), pytest.raises(OSError):
        plans.warehouse_batch_run(spark, odd, target)
    plans.load_staging_orders(spark, odd, target, run_time=datetime(2024, 7, 2))
    with pytest.raises(BatchOvertaken):
        plans.warehouse_batch_run(spark, odd, target)
    assert not warehouse.exists("order_fact")


@pytest.mark.parametrize("random_ids", [False, True])
def test_dimension_value_ids_are_stable_across_runs(spark, odd, target, random_ids):
    first_run = collect_rows(
        plans.payment_method_dim_append(spark, odd, target, random_ids=random_ids)
    )
    assert to_multiset(
        plans.payment_method_dim_append(
            spark, odd, target, date(2024, 8, 1), random_ids
        )
    ) == to_multiset(first_run)
    new_ids_by_value = {
        value: value_id
        for value_id, value, start_date, *_ in first_run
        if start_date == datetime(2024, 7, 1)
    }
    assert new_ids_by_value.keys() == {"pending", "Card ", "New", ""}
    assert all(
        value_id.endswith(f"-{value}") for value, value_id in new_ids_by_value.items()
    )
    assert len({row[0] for row in first_run}) == len(first_run)


def test_legacy_versioning_doubles_customer_rows_on_every_load(spark, tmp_path, target):
    source = write_tables(
        tmp_path, {"stg_customer_data": [("1", "A", None, None, LOAD_TIMES[0])]}
    )
    assert [
        plans.customer_dim_version_every_load(spark, source, target).count()
        for _ in range(4)
    ] == [1, 2, 4, 8]


def test_older_load_does_not_overwrite_order_status(spark, tmp_path, target):
    for load_time, status in [(LOAD_TIMES[1], "Paid"), (LOAD_TIMES[0], "Placed")]:
        source = write_tables(
            tmp_path / status,
            {"stg_order_data": [("SO1", *[None] * 9, status, load_time)]},
        )
        assert collect_rows(
            plans.order_status_fact_upsert(spark, source, target).select("order_status")
        ) == [("Paid",)]


def test_tables_are_created_once(spark, odd, target, warehouse):
    first_run_df = plans.ensure_warehouse_tables(spark, odd, target)
    paths_before = paths(warehouse)
    assert to_multiset(
        plans.ensure_warehouse_tables(spark, odd, target)
    ) == to_multiset(first_run_df.withColumn("created", lit(False)))
    assert paths(warehouse) == paths_before
    assert all(
        "/order_day=" in file for file in warehouse.read("order_fact").inputFiles()
    )


def test_batch_run_retries_failed_steps_and_is_idempotent(
    spark, odd, tmp_path, target, warehouse
):
    baseline = open_target(spark, None, str(tmp_path / "undisturbed"))
    expected_metrics = to_multiset(plans.warehouse_batch_run(spark, odd, baseline.root))
    with failing_to_publish(
        "stg_order_data", "customer_dim", "order_fact", "rejected_order_rows"
    ):
        assert (
            to_multiset(plans.warehouse_batch_run(spark, odd, target))
            == expected_metrics
        )
    assert snapshot_tables(warehouse) == snapshot_tables(baseline)
    for name in ["rejected_records", *map(quarantine_table, FEEDS)]:
        assert to_multiset(warehouse.read(name)) == to_multiset(baseline.read(name))

    paths_before = paths(warehouse)
    assert (
        to_multiset(plans.warehouse_batch_run(spark, odd, target)) == expected_metrics
    )
    assert paths(warehouse) == paths_before


def test_stopped_batch_keeps_dimensions_and_loads_facts_on_resume(
    spark, odd, target, warehouse
):
    with pytest.raises(RunStopped):
        apply_loads(
            open_target(spark, odd, target), lit(True), should_stop=lambda: True
        )
    paths_at_stop = {
        name: table_paths
        for name, table_paths in paths(warehouse).items()
        if table_paths
    }
    assert paths_at_stop.keys() == {
        name for name in WAREHOUSE_TABLES if name.endswith("_dim")
    }
    apply_loads(open_target(spark, odd, target), lit(True))
    assert (
        all(paths(warehouse).values())
        and paths(warehouse).items() >= paths_at_stop.items()
    )


def test_backlog_catch_up_matches_daily_loads(spark, odd, tmp_path, target, warehouse):
    daily_warehouse = open_target(spark, odd, str(tmp_path / "daily"))
    for day in sorted({load_time.date() for load_time in LOAD_TIMES}):
        apply_loads(daily_warehouse, to_calendar_date(LOAD_TIME) == day)

    with failing_to_publish("order_fact", "order_fact"), pytest.raises(OSError):
        plans.warehouse_backlog_catch_up(spark, odd, target)
    log = to_multiset(plans.warehouse_backlog_catch_up(spark, odd, target))
    assert log == to_multiset(
        run_sql(odd, load_reference_sql(plans.warehouse_backlog_catch_up))
    )
    assert snapshot_tables(warehouse) == snapshot_tables(daily_warehouse)

    paths_before = paths(warehouse)
    assert to_multiset(plans.warehouse_backlog_catch_up(spark, odd, target)) == log
    assert paths(warehouse) == paths_before


def test_partition_refresh_reports_stored_row_counts(spark, odd, target, warehouse):
    report_df = plans.order_fact_partition_refresh(spark, odd, target)
    counts_by_day = dict(
        collect_rows(
            warehouse.read("order_fact").groupBy(to_calendar_date("order_date")).count()
        )
    )
    assert all(
        counts_by_day.get(day, 0) == row_count
        for day, row_count in collect_rows(report_df.select("order_day", "rows_after"))
    )
    merged_df = plans.order_fact_upsert(spark, odd)
    assert to_multiset(
        warehouse.read("order_fact").drop("order_fact_id")
    ) == to_multiset(merged_df.drop("order_fact_id"))


def test_deduplication_archives_removed_rows_and_is_idempotent(
    spark, odd, target, warehouse
):
    quality.order_fact_deduplicate(spark, odd, target)
    assert (
        quality.order_fact_deduplicate(spark, odd, target)
        .filter("removed_rows > 0")
        .isEmpty()
    )
    combined_df = warehouse.read("order_fact").unionByName(
        warehouse.read("order_fact_removed").drop("reason")
    )
    assert to_multiset(combined_df.drop("total_price")) == to_multiset(
        (*row[:3], *row[4:]) for row in generate_edge_case_tables()["order_fact"]
    )


def test_renumbering_changes_only_surrogate_keys(spark, odd, target, warehouse):
    quality.order_fact_renumber(spark, odd, target)
    original = generate_edge_case_tables()["order_fact"]
    renumbered = collect_rows(warehouse.read("order_fact"))
    assert to_multiset(row[1:] for row in renumbered) == to_multiset(
        row[1:] for row in original
    )
    assert sorted(int(row[0]) for row in renumbered) == list(
        range(1, len(original) + 1)
    )


def test_backfills_late_arriving_and_float_formatted_customer_ids(
    spark, tmp_path, target, warehouse
):
    customer_by_order = {"late": "8", "drifted": "7.0", "fine": "7", "unknown": "9"}
    staged = {
        "stg_order_data": [
            (*order, *[None] * 9, LOAD_TIMES[0]) for order in customer_by_order.items()
        ],
        "stg_customer_data": [("8", None, None, None, LOAD_TIMES[2])],
    }
    source = write_tables(
        tmp_path,
        {
            **staged,
            "customer_dim": [("7", None, None, None, LOAD_TIMES[0], None, True)],
        },
    )
    merged_df = plans.order_fact_upsert(spark, source, target)
    plans.customer_dim_scd2(spark, source, target)
    backfilled_df = quality.order_fact_backfill_customers(spark, source, target)
    assert to_multiset(backfilled_df) == to_multiset(
        [("late", "8", "8", 1), ("drifted", "7.0", "7", 1)]
    )
    assert quality.order_fact_backfill_customers(spark, source, target).isEmpty()
    stored_df = warehouse.read("order_fact")
    assert dict(
        collect_rows(stored_df.select("order_id", "customer_id"))
    ) == customer_by_order | {"drifted": "7", "unknown": None}
    assert to_multiset(stored_df.drop("customer_id")) == to_multiset(
        merged_df.drop("customer_id")
    )


def test_customer_compaction_is_idempotent(spark, odd, target, warehouse):
    compacted = to_multiset(history.customer_dim_compact(spark, odd, target))
    assert to_multiset(history.customer_dim_compact(spark, odd, target)) == compacted
    null_id_rows = [
        row for row in generate_edge_case_tables()["customer_dim"] if row[0] is None
    ]
    assert to_multiset(warehouse.read("customer_dim_without_id")) == to_multiset(
        null_id_rows
    )


def test_revenue_refresh_matches_full_recomputation(spark, odd, target, warehouse):
    for _ in range(2):
        reports.revenue_per_customer_refresh(spark, odd, target)
    revenue_cents = coalesce(
        F.sum(col("total_price").try_cast("decimal(18,2)")) * 100, lit(0)
    ).cast("long")
    recomputed_df = (
        plans.order_fact_upsert(spark, odd)
        .groupBy("customer_id")
        .agg(count("*"), revenue_cents)
    )
    assert to_multiset(
        warehouse.read("revenue_per_customer_summary").drop("amount_count")
    ) == to_multiset(recomputed_df)


def test_only_invalid_payment_and_shipping_dates_fail_a_load(
    spark, tmp_path, target, warehouse
):
    def make_order(load_time, **fields):
        return (*map(fields.get, ORDER.columns), load_time)

    staged = [
        make_order(LOAD_TIMES[0], order_date="TBD", order_payment_date="nan"),
        make_order(LOAD_TIMES[1], order_shipping_date=""),
    ]
    quality.order_date_strict_check(
        spark, write_tables(tmp_path, {"stg_order_data": staged}), target
    )
    assert to_multiset(warehouse.read("order_date_verdicts")) == to_multiset(
        [(LOAD_TIMES[0], "passed"), (LOAD_TIMES[1], "failed")]
    )


@pytest.mark.parametrize("greatest", [10**39, 10**40 - 2, 10**18 - 1])
def test_surrogate_keys_increment_from_max_id_of_any_length(spark, tmp_path, greatest):
    source = write_partial_tables(
        tmp_path,
        order_fact=[
            "order_fact_id",
            ("7",),
            ("0" * 50 + "8",),
            (f"0{greatest}",),
            ("9" * 50 + "x",),
        ],
        stg_order_data=[
            f"order_id {LOAD_TIME}",
            *[(order_id, LOAD_TIMES[0]) for order_id in "ABC"],
        ],
    )
    inserted_df = plans.order_fact_upsert(spark, source).filter("order_id IS NOT NULL")
    assert to_multiset(inserted_df.select("order_fact_id")) == to_multiset(
        (str(greatest + offset),) for offset in (1, 2, 3)
    )


def test_history_replay_adds_only_new_days(spark, tmp_path, target):
    def run_replay(*rows):
        source = write_partial_tables(
            tmp_path,
            stg_customer_data=[f"customer_id customer_name {LOAD_TIME}", *rows],
        )
        versions_df = plans.customer_dim_history_replay(spark, source, target)
        return to_multiset(
            versions_df.select(
                "customer_id", "customer_name", F.day("start_date"), F.day("end_date")
            )
        )

    initial_versions = [("1", "A", 1, 4), ("1", "B", 4, None)]
    assert (
        run_replay(("1", "A", LOAD_TIMES[0]), ("1", "B", LOAD_TIMES[2]))
        == to_multiset(initial_versions)
        == run_replay()
    )
    updated_versions = [
        initial_versions[0],
        ("1", "B", 4, 15),
        ("1", "A", 15, None),
        ("2", "late", 1, None),
    ]
    assert run_replay(
        ("1", "A", LOAD_TIMES[3]), ("2", "late", LOAD_TIMES[0])
    ) == to_multiset(updated_versions)


def test_backfills_customer_from_later_batch_and_rejects_reused_run_time(
    spark, tmp_path, target, warehouse
):
    raw_dirs = {
        LOAD_TIMES[0]: write_raw_files(tmp_path / "first", order="A,7,10\nB,7,10"),
        LOAD_TIMES[2]: write_raw_files(
            tmp_path / "second", customer="7", order="B,,10"
        ),
    }
    for run_time, raw_dir in raw_dirs.items():
        plans.warehouse_batch_run(spark, target, target, raw_dir, run_time)
    assert collect_rows(
        quality.order_fact_backfill_customers(spark, target, target)
    ) == [("A", "7", "7", 1)]
    assert to_multiset(
        warehouse.read("order_fact").select("order_id", "customer_id")
    ) == to_multiset([("A", "7"), ("B", None)])
    with pytest.raises(BatchReusedError):
        plans.warehouse_batch_run(
            spark, target, target, raw_dirs[LOAD_TIMES[2]], LOAD_TIMES[0]
        )


def test_each_incremental_refresh_matches_full_recomputation(
    spark, tmp_path, target, warehouse
):
    def run_refresh(*staged):
        columns = f"order_id order_customer_id order_total_price {LOAD_TIME}"
        source = write_partial_tables(tmp_path, stg_order_data=[columns, *staged])
        result_df = reports.revenue_per_customer_refresh(spark, source, target)
        summary_df = warehouse.read("revenue_per_customer_summary").select(
            "customer_id", "amount_sum"
        )
        return sorted(collect_rows(result_df)), dict(collect_rows(summary_df))

    customers = ["customer_id current_flag", ("1", True), ("2", True), ("3", True)]
    write_partial_tables(
        tmp_path,
        customer_dim=customers,
        order_fact=["order_id customer_id total_price", ("A", "1", 10.0)],
    )
    assert (
        run_refresh(("B", "1", 5.0, LOAD_TIMES[2]))
        == ([("1", 1, 2, 10, 15)], {"1": 1500})
        == run_refresh()
    )
    plans.order_fact_upsert(spark, str(tmp_path), target)
    assert run_refresh() == ([("1", 2, 2, 15, 15)], {"1": 1500})
    assert run_refresh(("late", "1", 7.0, LOAD_TIMES[0])) == (
        [("1", 2, 3, 15, 22)],
        {"1": 2200},
    )
    assert run_refresh(("C", "2", 1.0, LOAD_TIMES[3]))[1] == {"1": 2200, "2": 100}
    assert run_refresh(("C", "3", 2.0, LOAD_TIMES[4]))[1] == {"1": 2200, "3": 200}


def test_erasure_removes_pii_from_all_files_and_preserves_other_data(
    spark, tmp_path, target, warehouse
):
    # All personal data in this test is synthetic.
    before_cutoff = datetime(2023, 5, 1)
    cutoff = datetime(2024, 1, 1)
    customers = [
        ("gone", "secret name", before_cutoff),
        ("gone", None, cutoff),
        ("new", "N", cutoff),
    ]
    customers += [
        (name, name.title(), before_cutoff) for name in ("recent", "undated", "staged")
    ]
    orders = [
        ("gone", before_cutoff, 5.0, "secret street"),
        ("recent", cutoff, 6.0, "R"),
        ("undated", None, 7.0, "U"),
    ]
    source = write_partial_tables(
        tmp_path / "shop",
        customer_dim=["customer_id customer_name start_date", *customers],
        stg_customer_data=[
            "customer_id customer_phone",
            *[("gone", "secret phone")] * 2,
        ],
        order_fact=["customer_id order_date total_price billing_address", *orders],
        stg_order_data=["order_customer_id", ("staged",)],
    )
    assert collect_rows(quality.erase_inactive_customers(spark, source, target)) == [
        ("gone", before_cutoff, 1, 2, 1)
    ]
    assert "secret" not in str(
        [
            collect_rows(pq.ParquetFile(file).read())
            for file in Path(target).rglob("*.parquet")
        ]
    )
    names_df = warehouse.read("customer_dim").select(
        "customer_id", "customer_name", "start_date"
    )
    assert to_multiset(names_df) == to_multiset(
        [("gone", None, before_cutoff), *customers[1:]]
    )
    orders_df = warehouse.read("order_fact").select(
        "customer_id", "order_date", "total_price", "billing_address"
    )
    assert to_multiset(orders_df) == to_multiset(
        [("gone", before_cutoff, 5.0, None), *orders[1:]]
    )

    paths_before = paths(warehouse)
    assert collect_rows(quality.erase_inactive_customers(spark, source, target)) == [
        ("gone", before_cutoff, 0, 0, 0)
    ]
    assert paths(warehouse) == paths_before and collect_rows(
        warehouse.read("erasure_log")
    ) == [("gone", before_cutoff, 1, 2, 1)]


def test_values_are_appended_to_their_dimensions_with_first_seen_start_date(
    spark, warehouse
):
    early = datetime(2024, 6, 1)
    late = datetime(2024, 6, 2)
    rows = [
        ("Card", "Post", "Open", None, late),
        ("Card", "nan", None, "Open", early),
        (None, None, None, None, early),
    ]
    base_schema = (
        "order_payment_method string, order_shipping_method string, order_status string"
    )
    orders_df = create_df(
        spark, rows, f"{base_schema}, order_shipping_status string, seen timestamp_ntz"
    )
    create_missing_tables(warehouse)
    for _ in range(2):
        append_all_values(warehouse, orders_df, col("seen"))
    expected = {
        "payment_method": "Card",
        "shipping_method": "Post",
        "order_status": "Open",
        "shipping_status": "Open",
    }
    assert to_multiset(read_value_dims(warehouse).drop("value_id")) == to_multiset(
        expected.items()
    )
    assert [warehouse.read(f"{name}_dim").first().start_date for name in expected] == [
        early,
        late,
        late,
        early,
    ]
