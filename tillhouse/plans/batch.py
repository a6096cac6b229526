"""Load one batch into all warehouse tables.

Each step writes one table and records the batch in that table's manifest. The manifests therefore track which steps
have completed, so a retried, resumed or resubmitted batch runs only the remaining steps.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.defaults import DRILL_SPLIT_DAY, RUN_TIME
from tillhouse.functions.dates import to_calendar_date, timestamp_literal
from tillhouse.functions.money import sum_prices
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.versions import is_current
from tillhouse.plans.customers import (
    build_batch_versions,
    get_current_names,
    write_versions,
)
from tillhouse.plans.merges import merge_feed
from tillhouse.plans.orders import merge_orders
from tillhouse.plans.staged import (
    get_valid_records,
    quarantine,
    quarantine_table,
    check_no_key_conflicts,
    get_latest_records,
)
from tillhouse.plans.staging import stage_files
from tillhouse.plans.tables import create_missing_tables
from tillhouse.plans.values import append_all_values
from tillhouse.schema import (
    CUSTOMER,
    FEEDS,
    INVENTORY,
    LOAD_TIME,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    WAREHOUSE_TABLES,
    Feed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Batch, Warehouse, open_target

log = logging.getLogger(__name__)

StagedFeeds = Mapping[Feed, DataFrame]

# The column summed for each table's control total. Tables not listed here use their count of current rows.
_CONTROL_COLUMNS = {
    "product_dim": "product_price",
    "order_fact": "total_price",
    "order_items_fact": "order_item_price",
    "inventory_fact": "inventory_quantity",
}


class RunStopped(Exception):
    """Raised when a batch is stopped on request before completion. Resubmitting it runs the remaining steps."""


class BatchOvertaken(Exception):
    """Raised when an incomplete batch can't be resumed because the staging tables no longer hold its rows."""


def is_applied(warehouse: Warehouse, batch: Batch) -> bool:
    """Return whether the batch has been committed to every dimension, fact and quarantine table."""
    return all(
        warehouse.took(name, batch)
        for name in [*WAREHOUSE_TABLES, *map(quarantine_table, FEEDS)]
    )


def read_staged(warehouse: Warehouse) -> StagedFeeds:
    """Read the staging table of each feed."""
    return {feed: warehouse.read(feed.staging_table) for feed in FEEDS}


def with_retry(step: Callable[..., object], *args: object) -> Callable[[], None]:
    """Return a callable that runs ``step(*args)`` and retries once on failure."""

    def run() -> None:
        try:
            step(*args)
        except Exception:
            log.warning(
                "%s failed and is tried once more", step.__name__, exc_info=True
            )
            step(*args)

    return run


def apply_batch(
    warehouse: Warehouse,
    staged: StagedFeeds,
    batch: Batch,
    batch_day: date,
    strict_dates: bool = False,
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Apply staged rows to all dimensions and then to all facts, checking ``should_stop`` between the two phases."""
    if is_applied(warehouse, batch):
        log.info("all tables have already taken the batch '%s'", batch.name)
        return
    create_missing_tables(warehouse)
    dimension_steps = [
        with_retry(
            write_versions,
            warehouse,
            build_batch_versions(staged[CUSTOMER], batch_day),
            batch,
        ),
        with_retry(merge_feed, warehouse, PRODUCT, staged[PRODUCT], batch),
        with_retry(
            append_all_values,
            warehouse,
            get_valid_records(staged[ORDER], ORDER),
            timestamp_literal(batch_day),
            batch,
        ),
    ]
    run_concurrently(warehouse.spark, dimension_steps)
    if should_stop():
        raise RunStopped(f"{batch.name} stopped after the dimensions")
    fact_steps = [
        with_retry(
            merge_orders,
            warehouse,
            get_latest_records(staged[ORDER], ORDER),
            batch,
            strict_dates,
        ),
        with_retry(merge_feed, warehouse, ORDER_ITEM, staged[ORDER_ITEM], batch),
        with_retry(merge_feed, warehouse, INVENTORY, staged[INVENTORY], batch),
        *[
            with_retry(quarantine, warehouse, feed, staged[feed], batch)
            for feed in FEEDS
        ],
    ]
    run_concurrently(warehouse.spark, fact_steps)


def run_batch(
    warehouse: Warehouse,
    raw_folder: str | None,
    run_time: datetime,
    strict_dates: bool = False,
    strict_keys: bool = False,
) -> Batch:
    """Stage and apply the raw files. ``run_time`` identifies the batch, so reruns with it are idempotent."""
    batch = Batch(f"run of {run_time}")
    with_retry(stage_files, warehouse, FEEDS, raw_folder, run_time, batch)()
    if not (
        all(warehouse.took_last(feed.staging_table, batch) for feed in FEEDS)
        or is_applied(warehouse, batch)
    ):
        raise BatchOvertaken(
            f"other rows were staged after the {batch.name}; submit its files under a new run time"
        )
    staged = read_staged(warehouse)
    if strict_keys:
        for feed, df in staged.items():
            check_no_key_conflicts(df, feed)
    apply_batch(warehouse, staged, batch, run_time.date(), strict_dates)
    return batch


def warehouse_batch_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
    strict_dates: bool = False,
    strict_keys: bool = False,
) -> DataFrame:
    """Clean and stage the raw files, update every dimension and fact, and return each table's control totals.

    ``strict_keys`` rejects a batch with conflicting values for a key, and ``strict_dates`` fails the order load if a
    payment or shipping date can't be parsed. Corrected files are a new batch and need a new ``run_time``.
    """
    warehouse = open_target(spark, source, target)
    batch = run_batch(warehouse, raw_folder, run_time, strict_dates, strict_keys)
    before_df = _compute_control_totals(
        {name: warehouse.read(name, before=batch) for name in WAREHOUSE_TABLES}
    )
    after_df = _compute_control_totals(
        {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    )
    return before_df.select("table_name", col("row_count").alias("rows_before")).join(
        after_df.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def warehouse_first_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the initial load from raw files only, and report orders and revenue per customer from the new tables.

    Existing tables in the source are ignored. Orders whose customer is missing from the files are grouped under a null
    customer.
    """
    warehouse = open_target(spark, source, target)
    create_missing_tables(Warehouse(spark, warehouse.root))
    run_batch(warehouse, raw_folder, run_time)
    line_counts_df = (
        warehouse.read("order_items_fact")
        .groupBy("order_id")
        .agg(count("*").alias("lines"))
    )
    totals_df = (
        lookup_join(warehouse.read("order_fact"), line_counts_df, "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            zero_if_null(F.sum("lines")).alias("line_count"),
            sum_prices("total_price").alias("total_revenue"),
            F.min("order_date").alias("first_order_date"),
        )
    )
    enriched_df = lookup_join(
        totals_df, get_current_names(warehouse.read("customer_dim")), "customer_id"
    )
    return enriched_df.select("customer_id", "customer_name", *totals_df.columns[1:])


def warehouse_restart_after_stop(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    split_day: date = DRILL_SPLIT_DAY,
) -> DataFrame:
    """Run a recovery drill: stop a batch midway, resume it, resubmit it, and return the control totals.

    Loads staged before ``split_day`` are applied as one batch. The remaining loads form the batch that is stopped.
    """
    warehouse = open_target(spark, source, target)
    is_before_split = to_calendar_date(LOAD_TIME) < split_day
    apply_loads(warehouse, is_before_split)
    try:
        apply_loads(warehouse, ~is_before_split, should_stop=lambda: True)
    except RunStopped as exc:
        log.info("%s", exc)
    for attempt in ("resuming", "resubmitting"):
        log.info("%s the stopped batch from what is stored", attempt)
        warehouse = open_target(spark, source, warehouse.root)
        apply_loads(warehouse, ~is_before_split)
    return _compute_control_totals(
        {feed.stored_table: warehouse.read(feed.stored_table) for feed in FEEDS}
    )


def apply_loads(
    warehouse: Warehouse,
    condition: Column,
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Apply the staged rows matching ``condition`` as one batch, named and dated by its latest load time."""
    staged = {feed: df.filter(condition) for feed, df in read_staged(warehouse).items()}
    max_load_time = (
        union_all(df.select(LOAD_TIME) for df in staged.values())
        .agg(F.max(LOAD_TIME))
        .first()[0]
    )
    if max_load_time is not None:
        apply_batch(
            warehouse,
            staged,
            Batch(f"loads up to {max_load_time}"),
            max_load_time.date(),
            should_stop=should_stop,
        )


def _compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` and control ``total`` of each table, including empty ones, in a single aggregation."""

    def get_control_amount(table_name: str) -> Column:
        control_col = _CONTROL_COLUMNS.get(table_name)
        return (
            (col(control_col) if control_col else is_current())
            .cast("double")
            .alias("amount")
        )

    amounts_df = union_all(
        df.select(lit(name).alias("table_name"), get_control_amount(name))
        for name, df in tables.items()
    )
    totals_df = amounts_df.groupBy("table_name").agg(
        count("*").alias("row_count"), sum_prices("amount").alias("total")
    )
    table_names_df = totals_df.sparkSession.tvf.explode(lit(list(tables))).toDF(
        "table_name"
    )
    total = when(col("table_name").isin(*_CONTROL_COLUMNS), col("total")).otherwise(
        zero_if_null("total")
    )
    return table_names_df.join(totals_df, "table_name", "left").withColumns(
        {"row_count": zero_if_null("row_count"), "total": total}
    )
