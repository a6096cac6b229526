"""Upsert streams of orders and order items into their fact tables. An older row never overwrites a newer one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators.joins import union_all
from tillhouse.operators.upsert import upsert_in_order
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.orders import merge_orders
from tillhouse.plans.staged import get_valid_records, quarantine, get_latest_records
from tillhouse.plans.tables import create_missing_tables
from tillhouse.schema import LOAD_TIME, TIMESTAMP, ORDER, ORDER_ITEM
from tillhouse.sources.warehouse import Batch, open_source, open_target
from tillhouse.streaming.runner import FILES_PER_BATCH, Inputs, run_stream
from tillhouse.streaming.state import log_table_name, remembering

_PRESERVED_COLUMNS = (
    "order_fact_id",
    "shipping_address",
    "billing_address",
    "payment_status",
)


def stream_order_fact_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Resolve and upsert orders as they arrive, and return each streamed order's current state in the fact table.

    Ties are broken by the raw date strings, which the fact table doesn't store, so the latest rows are also logged.
    """
    warehouse, last_id = open_target(spark, source, target), None
    deduplicate = partial(greatest_per_key, key=ORDER.key, first_by=[LOAD_TIME])

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal last_id
        with remembering(
            warehouse,
            ORDER.stored_table,
            get_valid_records(batch_df, ORDER),
            ORDER.key,
            deduplicate,
            batch,
        ) as events:
            last_id = merge_orders(
                warehouse, deduplicate(union_all(events)), batch, last_id=last_id
            )

    create_missing_tables(warehouse)
    warehouse.create(log_table_name(ORDER.stored_table), ORDER.staging_schema)
    inputs = Inputs(open_source(spark, source), [ORDER.staging_table], files_per_batch)
    run_stream(
        "order_upsert",
        inputs,
        warehouse,
        [merge_batch, partial(quarantine, warehouse, ORDER)],
        poll_seconds,
    )

    streamed_keys = (
        warehouse.read(log_table_name(ORDER.stored_table)).select(*ORDER.key).distinct()
    )
    facts = warehouse.read(ORDER.stored_table).drop(*_PRESERVED_COLUMNS)
    # Use an inner join: Spark would push a semi join below the aggregation that reduces a skewed order to one row.
    return (
        facts.groupBy(*facts.columns)
        .agg(count("*").alias("fact_rows"))
        .join(streamed_keys, list(ORDER.key))
    )


def stream_order_items_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert order items as they arrive, and return the fact table.

    An added ``loaded_at`` column distinguishes late-arriving rows from newer ones, so no other state is needed.
    The table is sorted by key, so a batch reads and rewrites only the files whose key ranges cover its orders.
    """
    warehouse = open_target(spark, source, target)

    def upsert_items(existing: DataFrame, changes: DataFrame) -> DataFrame:
        ordering_cols = ["loaded_at", *ORDER_ITEM.attributes]
        return upsert_in_order(
            _with_load_time(existing), changes, ORDER_ITEM.key, ordering_cols
        )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = get_latest_records(batch_df, ORDER_ITEM).withColumnRenamed(
            LOAD_TIME, "loaded_at"
        )
        warehouse.merge(
            ORDER_ITEM.stored_table, changes, ORDER_ITEM.key, upsert_items, batch
        )

    create_missing_tables(warehouse, [ORDER_ITEM.stored_table])
    inputs = Inputs(
        open_source(spark, source), [ORDER_ITEM.staging_table], files_per_batch
    )
    run_stream(
        "order_item_upsert",
        inputs,
        warehouse,
        [merge_batch, partial(quarantine, warehouse, ORDER_ITEM)],
        poll_seconds,
    )
    return _with_load_time(warehouse.read(ORDER_ITEM.stored_table))


def _with_load_time(df: DataFrame) -> DataFrame:
    return (
        df
        if "loaded_at" in df.columns
        else df.withColumn("loaded_at", lit(None).cast(TIMESTAMP))
    )
