"""Incrementally maintain aggregates over streams in which later records correct earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, stack, struct, when

from tillhouse.functions.dates import to_calendar_date
from tillhouse.functions.money import cents
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.summaries import apply_deltas, summarize, total_amount
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records, get_latest_records
from tillhouse.reports.lookups import get_product_prices
from tillhouse.schema import INVENTORY, LOAD_TIME, TIMESTAMP, ORDER
from tillhouse.sources.plain import create_empty_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_source, open_target
from tillhouse.streaming.runner import FILES_PER_BATCH, Inputs, run_stream
from tillhouse.streaming.state import log_table_name, overwrite_keys, remembering

LIVE_REVENUE_TABLE = "live_revenue_per_customer"
LIVE_STOCK_VALUE_TABLE = "live_inventory_value"
LIVE_STATUS_COUNTS_TABLE = "live_order_status_counts"


def stream_revenue_per_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain revenue per customer. A correction retracts the order's previous amount, even if its customer changed.

    Each order is counted once, using its latest record and the customer ID as staged.
    """
    warehouse = open_target(spark, None, target)

    def get_order_amounts(staged_df: DataFrame) -> DataFrame:
        customer_id = col("order_customer_id").alias("customer_id")
        amount = cents("order_total_price").alias("amount")
        return get_valid_records(staged_df, ORDER).select(
            "order_id", customer_id, amount, LOAD_TIME
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _update_summary(
            warehouse,
            LIVE_REVENUE_TABLE,
            get_order_amounts(batch_df),
            ORDER.key,
            "customer_id",
            batch,
        )

    _initialize_summary(
        warehouse,
        LIVE_REVENUE_TABLE,
        get_order_amounts(create_empty_df(spark, ORDER.staging_schema)),
        ORDER.key,
        "customer_id",
    )
    stream = Inputs(open_source(spark, source), [ORDER.staging_table], files_per_batch)
    run_stream("revenue_per_customer", stream, warehouse, [process_batch], poll_seconds)
    return warehouse.read(LIVE_REVENUE_TABLE).select(
        "customer_id",
        col("row_count").alias("order_count"),
        total_amount().alias("total_revenue"),
    )


def stream_inventory_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain inventory value per location, seeded from the inventory fact table. Stock counts are priced on arrival.

    Each (inventory_id, product_id) pair is counted once, using the quantity and location of its latest record.
    """
    warehouse = open_target(spark, source, target)

    def compute_inventory_value(inventory_df: DataFrame) -> DataFrame:
        priced_df = lookup_join(
            get_latest_records(inventory_df, INVENTORY),
            get_product_prices(warehouse.read("product_dim")),
            "product_id",
        )
        return priced_df.select(
            *inventory_df.columns,
            (col("inventory_quantity") * cents("product_price")).alias("amount"),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _update_summary(
            warehouse,
            LIVE_STOCK_VALUE_TABLE,
            compute_inventory_value(batch_df),
            INVENTORY.key,
            "inventory_location_id",
            batch,
        )

    # A null load time ensures that any streamed record supersedes the existing one.
    existing_df = warehouse.read(INVENTORY.stored_table).withColumn(
        LOAD_TIME, lit(None).cast(TIMESTAMP)
    )
    _initialize_summary(
        warehouse,
        LIVE_STOCK_VALUE_TABLE,
        compute_inventory_value(existing_df),
        INVENTORY.key,
        "inventory_location_id",
    )
    stream = Inputs(
        open_source(spark, source), [INVENTORY.staging_table], files_per_batch
    )
    run_stream("inventory_value", stream, warehouse, [process_batch], poll_seconds)
    return warehouse.read(LIVE_STOCK_VALUE_TABLE).select(
        "inventory_location_id",
        col("row_count").alias("positions"),
        total_amount().alias("total_inventory_value"),
    )


def stream_order_status_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count the distinct orders per load day and status as order rows arrive.

    No retractions are needed, so Spark's built-in state store maintains the counts and emits those that changed.
    """
    warehouse = open_target(spark, None, target)
    group_cols = ["load_day", "order_status"]

    def count_orders(orders_df: DataFrame) -> DataFrame:
        dated_df = (
            get_valid_records(orders_df, ORDER)
            .withColumn("load_day", to_calendar_date(LOAD_TIME))
            .fillna({"order_status": "unknown"})
        )
        return (
            dated_df.select(*group_cols, "order_id")
            .distinct()
            .groupBy(*group_cols)
            .agg(count("*").alias("order_count"))
        )

    def upsert_counts(batch_df: DataFrame, batch: Batch) -> None:
        # Materialize even a batch already committed to the table: the state store only advances if it is evaluated.
        with Scratch(spark) as scratch:
            updates_df = scratch.save(batch_df)
            overwrite_keys(
                warehouse,
                LIVE_STATUS_COUNTS_TABLE,
                updates_df.select(*group_cols),
                updates_df,
                batch,
            )

    warehouse.create(
        LIVE_STATUS_COUNTS_TABLE,
        count_orders(create_empty_df(spark, ORDER.staging_schema)).schema,
    )
    stream = Inputs(
        open_source(spark, source), [ORDER.staging_table], files_per_batch, count_orders
    )
    run_stream("order_status_counts", stream, warehouse, [upsert_counts], poll_seconds)
    return warehouse.read(LIVE_STATUS_COUNTS_TABLE)


def _initialize_summary(
    warehouse: Warehouse,
    summary_table: str,
    seed_df: DataFrame,
    key: Sequence[str],
    group_col: str,
) -> None:
    """Create the summary table and its event log from ``seed_df`` (one row per key) if the summary does not exist."""
    if not warehouse.exists(summary_table):
        warehouse.replace(log_table_name(summary_table), seed_df.orderBy(*key))
        warehouse.replace(
            summary_table,
            summarize(warehouse.read(log_table_name(summary_table)), group_col),
        )


def _update_summary(
    warehouse: Warehouse,
    summary_table: str,
    updates_df: DataFrame,
    key: Sequence[str],
    group_col: str,
    batch: Batch,
) -> None:
    """For each key in ``updates_df``, retract the previously counted record from the summary and add the latest one."""
    deduplicate = partial(greatest_per_key, key=key, first_by=[LOAD_TIME])
    sortable_record = struct(LOAD_TIME, *updates_df.drop(*key, LOAD_TIME).columns)
    with remembering(warehouse, summary_table, updates_df, key, deduplicate, batch) as (
        new_events,
        prior_events,
    ):
        latest_and_prior_df = (
            new_events.withColumn("is_new", lit(True))
            .unionByName(prior_events.withColumn("is_new", lit(False)))
            .groupBy(*key)
            .agg(
                F.max(sortable_record).alias("winner"),
                F.max(when(~col("is_new"), sortable_record)).alias("former"),
            )
        )
        changelog_df = latest_and_prior_df.select(
            stack(lit(2), "winner", lit(1), "former", lit(-1)).alias("row", "sign")
        )
        deltas_df = summarize(
            changelog_df.filter(isnotnull("row")).select("row.*", "sign"),
            group_col,
            col("sign"),
        )
        warehouse.merge(
            summary_table,
            deltas_df,
            [group_col],
            lambda *dfs: apply_deltas(*dfs, group_col).orderBy(group_col),
            batch,
        )
