"""Use the staged loads to reconstruct history that is overwritten in the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from tillhouse.functions.dates import to_calendar_date, seconds_between
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.runs import collapse_runs
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records
from tillhouse.reports.lookups import get_product_prices
from tillhouse.schema import DATE, INVENTORY, LOAD_TIME, ORDER, PRODUCT, Feed
from tillhouse.sources.warehouse import Warehouse, open_source, open_target

PRICE_HISTORY = "product_price_history"
DAILY_STOCK = "inventory_daily_snapshot"


def product_price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build price versions from the staged product loads, each with its validity period and previous price.

    Rows without a valid price are skipped. A product's first version takes its previous price from the dimension.
    """
    warehouse = open_target(spark, source, target)
    versions = _get_unchanged_periods(warehouse, PRODUCT, "product_price")
    stored_prices = get_product_prices(warehouse.read("product_dim")).withColumnRenamed(
        "product_price", "stored_price"
    )
    history = lookup_join(versions, stored_prices, "product_id").select(
        "product_id",
        col(LOAD_TIME).alias("valid_from"),
        col("next")[LOAD_TIME].alias("valid_to"),
        "product_price",
        coalesce("previous.product_price", "stored_price").alias("previous_price"),
    )
    warehouse.replace(PRICE_HISTORY, history)
    return warehouse.read(PRICE_HISTORY)


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count order status transitions across loads and compute their mean duration in hours.

    A status lasts from the load where it first appears to the next load with a different status. Backward transitions
    are included.
    """
    status_periods = _get_unchanged_periods(
        open_source(spark, source), ORDER, "order_status"
    )
    duration_seconds = seconds_between(LOAD_TIME, col("next")[LOAD_TIME]).cast("double")
    return (
        status_periods.filter(isnotnull("next"))
        .groupBy(
            col("order_status").alias("from_status"),
            col("next.order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            (avg(duration_seconds) / 3600).alias("mean_hours"),
        )
    )


def _get_unchanged_periods(warehouse: Warehouse, feed: Feed, column: str) -> DataFrame:
    """Collapse consecutive loads with the same ``column`` value into periods, using the maximum per key and load."""
    non_null_records = get_valid_records(
        warehouse.read(feed.staging_table), feed
    ).filter(isnotnull(column))
    max_per_load = non_null_records.groupBy(*feed.key, LOAD_TIME).agg(
        F.max(column).alias(column)
    )
    return collapse_runs(max_per_load, feed.key, LOAD_TIME, [column])


def inventory_daily_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return end-of-day stock per location over the date range of the staged counts.

    A position is one product on one shelf. It is initialized from its stored row and is empty if its quantity is <= 0.
    """
    warehouse = open_target(spark, source, target)
    staged = warehouse.read(INVENTORY.staging_table)
    first_day, last_day = staged.agg(
        F.min(to_calendar_date(LOAD_TIME)), F.max(to_calendar_date(LOAD_TIME))
    ).first()
    warehouse.replace(
        DAILY_STOCK,
        compute_daily_stock(
            warehouse.read(INVENTORY.stored_table), staged, first_day, last_day
        ),
    )
    return warehouse.read(DAILY_STOCK)


def compute_daily_stock(
    stored: DataFrame, staged: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Compute stock per day and location, forward-filling each count until the next for the same shelf and product.

    To avoid exploding every position by day, each count emits a positive delta on the day it is recorded and a
    negative delta on the day it is superseded. Only the running totals per location are exploded. Each window
    partition has at most one row per day.
    """
    counts = union_all(
        [get_valid_records(stored, INVENTORY), get_valid_records(staged, INVENTORY)]
    )
    dated_counts = counts.withColumn(
        "day", coalesce(to_calendar_date(LOAD_TIME), lit(first_day).cast(DATE))
    )
    daily_counts = greatest_per_key(
        dated_counts, [*INVENTORY.key, "day"], first_by=[LOAD_TIME]
    )
    replaced_on = lead("day").over(Window.partitionBy(*INVENTORY.key).orderBy("day"))
    signed_counts = daily_counts.withColumn("replaced_on", replaced_on).select(
        "inventory_location_id",
        "inventory_quantity",
        stack(lit(2), "day", lit(1), "replaced_on", lit(-1)).alias("day", "sign"),
    )
    sign = col("sign")
    quantity = col("inventory_quantity")
    metrics = {
        "positions": sign,
        "total_quantity": sign * zero_if_null(quantity),
        "empty_positions": when(quantity <= 0, sign).otherwise(0),
    }
    daily_deltas = (
        signed_counts.filter(isnotnull("day"))
        .groupBy("inventory_location_id", "day")
        .agg(*[F.sum(delta).alias(name) for name, delta in metrics.items()])
    )
    location_window = Window.partitionBy("inventory_location_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(location_window) for name in metrics}
    ).withColumn(
        "until",
        coalesce(
            date_sub(lead("day").over(location_window), 1), lit(last_day).cast(DATE)
        ),
    )
    snapshot_day = explode(sequence("day", "until")).alias("snapshot_day")
    return running_totals.filter(col("positions") > 0).select(
        snapshot_day, "inventory_location_id", *metrics
    )
