"""Process a multi-day backlog of staged loads.

The result is the same as applying each load day in order, but each table is merged only once, because a merge scans
the whole target table no matter how small the daily load is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.functions.dates import to_calendar_date, start_of_day, timestamp_literal
from tillhouse.functions.numbers import sum_if
from tillhouse.operators.joins import anti_join, lookup_join, union_all
from tillhouse.operators.upsert import find_inserts
from tillhouse.operators.versions import is_current
from tillhouse.plans.batch import StagedFeeds, read_staged, with_retry
from tillhouse.plans.customers import build_daily_versions, write_versions
from tillhouse.plans.merges import merge_feed
from tillhouse.plans.orders import build_fact_updates, upsert_orders
from tillhouse.plans.staged import (
    get_valid_records,
    has_key,
    quarantine,
    get_latest_records,
)
from tillhouse.plans.tables import create_missing_tables
from tillhouse.plans.values import append_all_values, read_value_dims
from tillhouse.schema import (
    CUSTOMER,
    DATE,
    FEEDS,
    INVENTORY,
    LOAD_TIME,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    TEXT,
    LONG,
    Feed,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Batch, Warehouse, open_target

LOAD_LOG_TABLE = "load_log"
# Pending log entries for the days being applied. They are appended to the log once every table has committed them.
LOAD_PLAN_TABLE = "load_plan"
_LOG_SCHEMA = columns(
    load_day=DATE,
    feed=TEXT,
    staged_rows=LONG,
    rejected_rows=LONG,
    superseded_rows=LONG,
    new_keys=LONG,
    known_keys=LONG,
)


def build_log_entries(staged: DataFrame, stored_df: DataFrame, feed: Feed) -> DataFrame:
    """Break down a feed's staged rows per load day into rejected rows, superseded rows, new keys and known keys."""
    daily_counts_df = staged.groupBy(
        to_calendar_date(LOAD_TIME).alias("load_day"), *feed.key
    ).count()
    first_seen_df = (
        daily_counts_df.filter(has_key(feed))
        .groupBy(*feed.key)
        .agg(F.min("load_day").alias("load_day"))
    )
    inserts_df = find_inserts(stored_df, first_seen_df, feed.key).select(
        "load_day", lit(True).alias("is_new")
    )
    staged_count = F.sum("count")
    key_count = count_if(has_key(feed))
    new_key_count = count("is_new")
    rejected_count = sum_if(~has_key(feed), "count")
    return (
        union_all([daily_counts_df, inserts_df])
        .groupBy("load_day")
        .agg(
            lit(feed.name).alias("feed"),
            staged_count.alias("staged_rows"),
            rejected_count.alias("rejected_rows"),
            (staged_count - rejected_count - key_count).alias("superseded_rows"),
            new_key_count.alias("new_keys"),
            (key_count - new_key_count).alias("known_keys"),
        )
    )


def warehouse_backlog_catch_up(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the staged load days that are not yet in the load log, in date order, and return the log.

    The log has one row per load day and feed. It breaks down the staged rows into rejected rows, rows superseded by
    another row from the same day, and one row for each new or known key.
    """
    warehouse = open_target(spark, source, target)
    create_missing_tables(warehouse)
    warehouse.create(LOAD_LOG_TABLE, _LOG_SCHEMA)
    if warehouse.exists(LOAD_PLAN_TABLE):
        _execute_load_plan(warehouse)
    logged_days = _group_days_by_feed(warehouse.read(LOAD_LOG_TABLE))
    log_entries = [
        build_log_entries(
            df.filter(~to_calendar_date(LOAD_TIME).isin(logged_days[feed])),
            warehouse.read(feed.stored_table),
            feed,
        )
        for feed, df in read_staged(warehouse).items()
    ]
    warehouse.replace(LOAD_PLAN_TABLE, union_all(log_entries))
    _execute_load_plan(warehouse)
    return warehouse.read(LOAD_LOG_TABLE)


def _execute_load_plan(warehouse: Warehouse) -> None:
    """Apply the planned days that are not yet logged. After a failure, this resumes the same batch."""
    log_df = warehouse.read(LOAD_LOG_TABLE)
    pending_df = anti_join(
        warehouse.read(LOAD_PLAN_TABLE), log_df.select("load_day", "feed")
    )
    pending_days = _group_days_by_feed(pending_df)
    if any(pending_days.values()):
        staged = {
            feed: df.filter(to_calendar_date(LOAD_TIME).isin(pending_days[feed]))
            for feed, df in read_staged(warehouse).items()
        }
        batch = Batch("backlog", number=log_df.count())
        _apply_days(warehouse, staged, batch)
        warehouse.append(LOAD_LOG_TABLE, pending_df, batch)


def _apply_days(warehouse: Warehouse, staged: StagedFeeds, batch: Batch) -> None:
    steps = [
        with_retry(_merge_orders_as_loaded, warehouse, staged, batch),
        with_retry(
            write_versions, warehouse, build_daily_versions(staged[CUSTOMER]), batch
        ),
        *[
            with_retry(merge_feed, warehouse, feed, staged[feed], batch)
            for feed in (PRODUCT, ORDER_ITEM, INVENTORY)
        ],
        *[
            with_retry(quarantine, warehouse, feed, staged[feed], batch)
            for feed in FEEDS
        ],
    ]
    run_concurrently(warehouse.spark, steps)


def _merge_orders_as_loaded(
    warehouse: Warehouse, staged: StagedFeeds, batch: Batch
) -> None:
    """Merge orders, resolving each against the customers known as of its load day."""
    append_all_values(
        warehouse,
        get_valid_records(staged[ORDER], ORDER),
        start_of_day(LOAD_TIME),
        batch,
    )
    current_customers_df = warehouse.read(CUSTOMER.stored_table, before=batch).filter(
        is_current()
    )
    customer_date_dfs = [
        current_customers_df.select(
            "customer_id", to_calendar_date(timestamp_literal(date.min)).alias("day")
        ),
        get_valid_records(staged[CUSTOMER], CUSTOMER).select(
            "customer_id", to_calendar_date(LOAD_TIME).alias("day")
        ),
    ]
    first_seen_df = (
        union_all(customer_date_dfs)
        .groupBy("customer_id")
        .agg(F.min("day"))
        .toDF("order_customer_id", "since")
    )
    orders_df = lookup_join(
        get_latest_records(staged[ORDER], ORDER), first_seen_df, "order_customer_id"
    ).withColumn(
        "customer_id",
        when(col("since") <= to_calendar_date(LOAD_TIME), col("order_customer_id")),
    )
    upsert_orders(
        warehouse, build_fact_updates(orders_df, read_value_dims(warehouse)), batch
    )


def _group_days_by_feed(entries_df: DataFrame) -> dict[Feed, list[date]]:
    rows = entries_df.select("feed", "load_day").collect()
    return {
        feed: [day for feed_name, day in rows if feed_name == feed.name]
        for feed in FEEDS
    }
