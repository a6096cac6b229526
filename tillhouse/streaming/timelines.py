"""Streaming results that depend on per-key event order. Late events are merged into the history by load time."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, lit

from tillhouse.operators.joins import lookup_join, union_all, build_key_range_filter
from tillhouse.operators.runs import collapse_runs
from tillhouse.operators.upsert import find_inserts
from tillhouse.operators.versions import build_scd2_versions
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records, quarantine
from tillhouse.schema import (
    CUSTOMER,
    INVENTORY,
    LOAD_TIME,
    TIMESTAMP,
    ORDER,
    ORDER_ITEM,
    TEXT,
    WAREHOUSE_TABLES,
    LONG,
    columns,
)
from tillhouse.sources.warehouse import Batch, open_source, open_target
from tillhouse.streaming.runner import FILES_PER_BATCH, Inputs, run_stream
from tillhouse.streaming.state import recompute_keys

LIVE_CUSTOMERS_TABLE = "live_customer_dim"
STOCKOUT_ALERTS_TABLE = "stockout_alerts"
ORDER_MATCHES_TABLE = "order_line_matches"

_ALERT_SCHEMA = columns(
    inventory_id=TEXT,
    product_id=TEXT,
    out_at=TIMESTAMP,
    back_at=TIMESTAMP,
    empty_counts=LONG,
)
_MATCH_SCHEMA = columns(
    order_id=TEXT,
    first_loaded_at=TIMESTAMP,
    matched_products=LONG,
    first_line_at=TIMESTAMP,
)


def stream_customer_scd2(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 customer dimension from a stream. A late row may split a version or shift its start time.

    Versions start at the exact load time of the first row with their values, and each customer has exactly one current
    row.
    """
    warehouse = open_target(spark, None, target)

    def deduplicate(events: DataFrame) -> DataFrame:
        return greatest_per_key(events, [*CUSTOMER.key, LOAD_TIME])

    def build_versions(history_df: DataFrame) -> DataFrame:
        return build_scd2_versions(
            history_df, CUSTOMER.key, LOAD_TIME, CUSTOMER.attributes
        ).drop("is_first")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        recompute_keys(
            warehouse,
            LIVE_CUSTOMERS_TABLE,
            get_valid_records(batch_df, CUSTOMER),
            CUSTOMER.key,
            deduplicate,
            build_versions,
            batch,
        )

    warehouse.create(LIVE_CUSTOMERS_TABLE, WAREHOUSE_TABLES[CUSTOMER.stored_table])
    stream = Inputs(
        open_source(spark, source), [CUSTOMER.staging_table], files_per_batch
    )
    run_stream(
        "customer_versions",
        stream,
        warehouse,
        [process_batch, partial(quarantine, warehouse, CUSTOMER)],
        poll_seconds,
    )
    return warehouse.read(LIVE_CUSTOMERS_TABLE)


def stream_stockout_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Open one alert each time an (inventory_id, product_id) pair goes out of stock, and close it on restock.

    A stockout is a run of consecutive stock counts of 0 or less. ``back_at`` is null while it is ongoing, and a
    late-arriving count may extend, split or end it.
    """
    warehouse = open_target(spark, None, target)

    def deduplicate(events: DataFrame) -> DataFrame:
        return events.groupBy(*INVENTORY.key, LOAD_TIME).agg(
            F.max("inventory_quantity").alias("inventory_quantity")
        )

    def find_stockouts(history_df: DataFrame) -> DataFrame:
        stock_status_df = history_df.withColumn(
            "is_out", col("inventory_quantity") <= 0
        )
        stockouts_df = collapse_runs(
            stock_status_df, INVENTORY.key, LOAD_TIME, ["is_out"]
        ).filter("is_out")
        return stockouts_df.select(
            *INVENTORY.key, LOAD_TIME, f"next.{LOAD_TIME}", "run_length"
        ).toDF(*_ALERT_SCHEMA.names)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = get_valid_records(batch_df, INVENTORY).filter(
            isnotnull("inventory_quantity")
        )
        recompute_keys(
            warehouse,
            STOCKOUT_ALERTS_TABLE,
            valid_df,
            INVENTORY.key,
            deduplicate,
            find_stockouts,
            batch,
        )

    warehouse.create(STOCKOUT_ALERTS_TABLE, _ALERT_SCHEMA)
    stream = Inputs(
        open_source(spark, source), [INVENTORY.staging_table], files_per_batch
    )
    run_stream("stockout_alerts", stream, warehouse, [process_batch], poll_seconds)
    return warehouse.read(STOCKOUT_ALERTS_TABLE)


def stream_orders_match_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    within_hours: int = 72,
) -> DataFrame:
    """Join new orders to line items loaded within ``within_hours`` of their first load to detect orders with no items.

    Every order referenced in a batch is rematched, because line items may arrive before their order and an earlier
    first load time shifts the match window.
    """
    warehouse = open_target(spark, source, target)
    feeds = (ORDER_ITEM, ORDER)
    # In the unioned stream, order rows have a null product_id.
    is_order = isnull("product_id")

    def union_streams(*streams: DataFrame) -> DataFrame:
        return union_all(
            get_valid_records(df, feed).select(*feed.key, LOAD_TIME)
            for df, feed in zip(streams, feeds)
        )

    def match_order_items(history_df: DataFrame) -> DataFrame:
        first_loads_df = (
            history_df.filter(is_order)
            .groupBy("order_id")
            .agg(F.min(LOAD_TIME).alias("first_loaded_at"))
        )
        matched_df = (
            lookup_join(
                history_df.filter(~is_order), first_loads_df, "order_id", "inner"
            )
            .filter(
                F.abs(col(LOAD_TIME) - col("first_loaded_at"))
                <= lit(timedelta(hours=within_hours))
            )
            .groupBy("order_id")
            .agg(
                count_distinct("product_id").alias("matched_products"),
                F.min(LOAD_TIME).alias("first_line_at"),
            )
        )
        existing_df = warehouse.read(
            ORDER.stored_table, where=build_key_range_filter(first_loads_df)
        )
        return (
            find_inserts(existing_df, first_loads_df, ORDER.key)
            .join(matched_df, "order_id", "left")
            .fillna({"matched_products": 0})
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        recompute_keys(
            warehouse,
            ORDER_MATCHES_TABLE,
            batch_df,
            ORDER.key,
            lambda events: events.distinct(),
            match_order_items,
            batch,
        )

    warehouse.create(ORDER_MATCHES_TABLE, _MATCH_SCHEMA)
    stream = Inputs(
        open_source(spark, source),
        [feed.staging_table for feed in feeds],
        files_per_batch,
        union_streams,
    )
    run_stream("order_line_matches", stream, warehouse, [process_batch], poll_seconds)
    return warehouse.read(ORDER_MATCHES_TABLE)
