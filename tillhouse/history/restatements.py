"""Break down how staged loads restate previously reported monthly revenue and inventory value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    stack,
    struct,
    when,
)

from tillhouse.functions.dates import to_calendar_date, start_of_month, parse_feed_date
from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records
from tillhouse.schema import INVENTORY, LOAD_TIME, ORDER, PRODUCT, Feed
from tillhouse.sources.warehouse import Warehouse, open_source


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue per order month as of each load day, with the changes due to new orders and corrections.

    Instead of rebuilding the fact table for each day, this sums deltas that add each order's daily version and reverse
    the previous one. A month is included on days when it has orders or loses its last order.
    """
    warehouse = open_source(spark, source)
    staged = get_valid_records(warehouse.read(ORDER.staging_table), ORDER).withColumn(
        "load_day", to_calendar_date(LOAD_TIME)
    )
    deltas = _compute_order_deltas(warehouse.read(ORDER.stored_table), staged)

    # Aggregation leaves at most one row per month and load day. Stored rows are added under a null load day.
    metrics = ("rows", "amount", "new_amount")
    group_keys = ["order_month", "load_day"]
    daily_deltas = deltas.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    load_days = staged.agg(collect_set("load_day")).scalar()
    exploded_deltas = daily_deltas.withColumn("days", load_days).withColumn(
        "day", explode("days")
    )
    is_same_day = col("load_day").eqNullSafe(col("day"))
    return (
        exploded_deltas.filter(isnull("load_day") | (col("load_day") <= col("day")))
        .groupBy("day", "order_month")
        .agg(
            F.sum("rows").alias("order_count"),
            from_cents(zero_if_null(F.sum("amount"))).alias("revenue"),
            from_cents(sum_if(is_same_day, "new_amount")).alias("new_revenue"),
            from_cents(
                sum_if(is_same_day, "amount") - sum_if(is_same_day, "new_amount")
            ).alias("corrected_revenue"),
            sum_if(~is_same_day, "rows").alias("rows_before"),
        )
        .filter(greatest("order_count", "rows_before") > 0)
        .drop("rows_before")
        .withColumnRenamed("day", "load_day")
    )


def inventory_value_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each location's inventory value before and after the staged loads by transfer, quantity and price.

    Transfers and quantity changes are valued at the old price, and price changes at the new quantity. A product that
    is new to its shelf opens with zero quantity at its new location. Missing quantities and prices default to 0.
    """
    warehouse = open_source(spark, source)
    location_column = "inventory_location_id"
    positions = _get_old_and_new_values(
        _read_stored_and_staged(warehouse, INVENTORY),
        INVENTORY,
        "inventory_quantity",
        location_column,
    )
    priced_products = _read_stored_and_staged(warehouse, PRODUCT).filter(
        isnotnull("product_price")
    )
    prices = _get_old_and_new_values(priced_products, PRODUCT, "product_price").select(
        "product_id",
        *[
            cents(f"{version}.product_price").alias(f"{version}_price")
            for version in ("old", "new")
        ],
    )

    old_price = zero_if_null("old_price")
    new_price = zero_if_null("new_price")
    old_quantity = zero_if_null("old.inventory_quantity")
    new_quantity = zero_if_null("new.inventory_quantity")
    valuations = {
        "opening": old_quantity * old_price,
        "recounted": new_quantity * old_price,
        "closing": new_quantity * new_price,
    }
    route_keys = [
        coalesce("old", "new")[location_column].alias("origin"),
        col("new")[location_column].alias("destination"),
    ]
    grouped_by_route = lookup_join(positions, prices, "product_id").groupBy(*route_keys)
    route_totals = grouped_by_route.agg(
        *[F.sum(value).alias(name) for name, value in valuations.items()]
    )

    stacked_locations = stack(
        lit(2), "origin", lit(False), "destination", lit(True)
    ).alias(location_column, "is_new")
    unpivoted = route_totals.select("*", stacked_locations)
    transfer_value = when(~equal_null("origin", "destination"), col("opening"))
    metrics = {
        "opening_value": (False, col("opening")),
        "moved_out": (False, transfer_value),
        "moved_in": (True, transfer_value),
        "quantity_effect": (True, col("recounted") - col("opening")),
        "price_effect": (True, col("closing") - col("recounted")),
        "closing_value": (True, col("closing")),
    }
    agg_exprs = [
        from_cents(sum_if(col("is_new") == is_new, value)).alias(name)
        for name, (is_new, value) in metrics.items()
    ]
    return unpivoted.groupBy(location_column).agg(*agg_exprs)


def _compute_order_deltas(order_fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute ``rows`` and ``amount`` deltas by order month and load day. ``new_amount`` is the new orders' share."""
    daily_versions = greatest_per_key(
        staged, ["order_id", "load_day"], first_by=[LOAD_TIME]
    ).select(
        "order_id",
        start_of_month(parse_feed_date("order_date")).alias("order_month"),
        cents("order_total_price").alias("price"),
        col("load_day").alias("since"),
        lead("load_day")
        .over(Window.partitionBy("order_id").orderBy("load_day"))
        .alias("until"),
    )
    first_load_days = staged.groupBy("order_id").agg(
        F.min("load_day").alias("first_day")
    )
    stored = lookup_join(order_fact, first_load_days, "order_id").select(
        "order_id",
        start_of_month("order_date").alias("order_month"),
        cents("total_price").alias("price"),
        col("first_day").alias("until"),
    )
    # A staged order is counted once per stored row that it replaces, or once if it is new.
    replaced_counts = (
        stored.filter(isnotnull("until"))
        .groupBy("order_id")
        .agg(count("*").alias("copies"))
    )
    versions = union_all(
        [
            stored,
            daily_versions.join(first_load_days, "order_id").join(
                replaced_counts, "order_id", "left"
            ),
        ]
    )

    row_count = coalesce("copies", lit(1))
    new_amount = when(
        isnull("copies") & (col("since") == col("first_day")), col("price")
    )
    entry_and_reversal = stack(
        lit(2), "since", row_count, new_amount, "until", -row_count, lit(None)
    )
    deltas = versions.select(
        "order_month",
        "price",
        entry_and_reversal.alias("load_day", "rows", "new_amount"),
    )
    return deltas.filter((col("rows") > 0) | isnotnull("load_day")).withColumn(
        "amount", expr("rows * price")
    )


def _read_stored_and_staged(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return get_valid_records(
        union_all(map(warehouse.read, (feed.stored_table, feed.staging_table))), feed
    )


def _get_old_and_new_values(
    df: DataFrame, feed: Feed, *value_columns: str
) -> DataFrame:
    """For each key, return the maximum stored values (null load time) as ``old`` and the latest overall as ``new``."""
    state = struct(*value_columns)
    old = F.max(when(isnull(LOAD_TIME), state))
    new = F.max(struct(LOAD_TIME, state.alias("state")))["state"]
    return df.groupBy(*feed.key).agg(old.alias("old"), new.alias("new"))
