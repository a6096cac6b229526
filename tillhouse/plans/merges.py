"""Upsert the tables that keep only the latest record per key: products, order items and inventory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.upsert import upsert, upsert_in_order
from tillhouse.plans.staged import quarantine, get_latest_records
from tillhouse.plans.tables import create_missing_tables
from tillhouse.schema import INVENTORY, ORDER_ITEM, PRODUCT, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Batch, Warehouse, open_target


def merge_feed(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert the latest staged record for each key into the feed's warehouse table."""
    # A load updates the items of only a few, mostly recent orders. Sorting by key clusters them into a few files.
    merge_fn = partial(upsert_in_order if feed is ORDER_ITEM else upsert, key=feed.key)
    warehouse.merge(
        feed.stored_table,
        get_latest_records(staged, feed).select(*feed.columns),
        feed.key,
        merge_fn,
        batch,
    )


def product_dim_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staged products into the product dimension (SCD Type 1) and return it."""
    return _merge_staged(open_target(spark, source, target), PRODUCT)


def order_items_fact_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staged order items into their fact table, keyed by order and product, and return it."""
    return _merge_staged(open_target(spark, source, target), ORDER_ITEM)


def inventory_fact_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staged stock counts (absolute levels, not deltas) into the inventory fact table and return it."""
    return _merge_staged(open_target(spark, source, target), INVENTORY)


def _merge_staged(warehouse: Warehouse, feed: Feed) -> DataFrame:
    create_missing_tables(warehouse, [feed.stored_table])
    staged = warehouse.read(feed.staging_table)
    run_concurrently(
        warehouse.spark,
        [partial(step, warehouse, feed, staged) for step in (merge_feed, quarantine)],
    )
    return warehouse.read(feed.stored_table)
