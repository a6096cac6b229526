"""Product revenue and inventory reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.dates import timestamp_literal, start_of_month
from tillhouse.functions.missing import finite
from tillhouse.functions.money import from_cents, sum_line_cents, sum_prices
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.operators.running import with_preceding_sum
from tillhouse.operators.winners import top_n_per_key
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.reports.lookups import (
    get_order_dates,
    get_product_categories,
    get_stock_on_hand,
)
from tillhouse.schema import SHIPPING_STATUS
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_source

# Cumulative revenue percentages. A product gets the first class that higher-ranked products haven't filled, else C.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products_per_category(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue for each category and month.

    Lines are assigned to the month of their order's earliest date. Uncategorized products are ranked under ``unknown``,
    and ties are broken by ascending product ID.
    """
    warehouse = open_source(spark, source)
    sales = (
        lookup_join(
            _read_priced_lines(warehouse),
            get_order_dates(warehouse.read("order_fact")),
            "order_id",
            "inner",
        )
        .groupBy(start_of_month("order_date").alias("order_month"), "product_id")
        .agg(F.sum("order_quantity").alias("units"), _revenue())
    )
    categorized = sales.join(
        get_product_categories(warehouse.read("product_dim")), "product_id", "left"
    )
    group_cols = ["order_month", "product_category"]
    top_products = top_n_per_key(
        categorized.fillna({"product_category": "unknown"}),
        group_cols,
        _order_by_revenue_desc(),
        count,
    )
    return top_products.select(
        *group_cols,
        "rank_no",
        "product_id",
        "units",
        from_cents("revenue").alias("revenue"),
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue.

    Class A covers the top products up to 80% of revenue, and class B up to 95%. Each class includes the product that
    crosses its threshold. Products without positive revenue are excluded.
    """
    revenue = col("revenue")
    preceding_revenue = col("revenue_before")
    sales = (
        _read_priced_lines(open_source(spark, source))
        .groupBy("product_id")
        .agg(_revenue())
        .filter(revenue > 0)
    )
    ranked = with_preceding_sum(
        sales,
        [],
        _order_by_revenue_desc(),
        Scratch(spark),
        products_before=lit(1),
        revenue_before=revenue,
    )
    total_revenue = ranked.agg(F.sum(revenue)).scalar()
    class_exprs = [
        when(preceding_revenue * 100 < col("total") * threshold, name)
        for name, threshold in _ABC_THRESHOLDS.items()
    ]
    return ranked.withColumn("total", total_revenue).select(
        "product_id",
        (col("products_before") + 1).alias("rank_no"),
        from_cents(revenue).alias("revenue"),
        ((preceding_revenue + revenue).cast("double") / col("total")).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def inventory_value_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Return the total inventory value per location, highest first, excluding unknown products.

    Stock is counted once per matching product dimension row. Prices are summed before the join
    to avoid a many-to-many fan-out when a product is duplicated on both sides.
    """
    warehouse = open_source(spark, source)
    prices = (
        warehouse.read("product_dim")
        .groupBy("product_id")
        .agg(sum_prices("product_price").alias("price"))
    )
    return (
        lookup_join(warehouse.read("inventory_fact"), prices, "product_id", "inner")
        .groupBy("inventory_location_id")
        .agg(
            sum_prices("price", col("inventory_quantity")).alias(
                "total_inventory_value"
            )
        )
        .orderBy(desc("total_inventory_value"))
    )


def stock_cover_days(
    spark: SparkSession, source: str, day: date = REPORT_DAY, period_days: int = 28
) -> DataFrame:
    """Calculate days of stock cover per product from its sales rate over the ``period_days`` before ``day``.

    ``cover_days`` is 0 for products with sales but no stock, and null for products with no sales.
    """
    warehouse = open_source(spark, source)
    prior_orders = warehouse.read("order_fact", where=col("order_day") < day)
    recent_orders = get_order_dates(prior_orders).filter(
        col("order_date") >= timestamp_literal(day - timedelta(period_days))
    )
    units_sold = (
        semi_join(_read_sold_lines(warehouse), recent_orders.select("order_id"))
        .groupBy("product_id")
        .agg(F.sum("order_quantity").alias("units_sold"))
    )
    products = (
        get_stock_on_hand(warehouse.read("inventory_fact"))
        .join(units_sold, "product_id", "full")
        .fillna(0)
    )
    return products.withColumn(
        "cover_days", try_divide(col("on_hand") * float(period_days), "units_sold")
    )


def stock_allocation(
    spark: SparkSession, source: str, pending_status: str = "Pending"
) -> DataFrame:
    """Allocate on-hand stock to orders pending shipment, oldest first (FIFO), and report any shortfall.

    Each order is filled as far as possible from the remaining stock across all locations. Undated orders come last.
    """
    warehouse = open_source(spark, source)
    pending_orders = (
        with_dimension_values(
            warehouse.read("order_fact"), read_value_dims(warehouse), [SHIPPING_STATUS]
        )
        .filter(col("shipping_status") == pending_status)
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    order_demand = (
        lookup_join(_read_sold_lines(warehouse), pending_orders, "order_id", "inner")
        .groupBy("product_id", "order_date", "order_id")
        .agg(F.sum("order_quantity").alias("demand"))
    )
    demand = col("demand")
    oldest_first = [asc_nulls_last("order_date"), "order_id"]
    running_demand = with_preceding_sum(
        order_demand, ["product_id"], oldest_first, Scratch(spark), demand_before=demand
    )
    allocated = least(
        demand, greatest(zero_if_null("on_hand") - col("demand_before"), lit(0))
    )
    return lookup_join(
        running_demand,
        get_stock_on_hand(warehouse.read("inventory_fact")),
        "product_id",
    ).select(
        "order_id",
        "product_id",
        "demand",
        allocated.alias("allocated"),
        (demand - allocated).alias("shortfall"),
    )


def _read_priced_lines(warehouse: Warehouse) -> DataFrame:
    is_priced = isnotnull("order_quantity") & finite("order_item_price").isNotNull()
    return warehouse.read("order_items_fact").filter(
        isnotnull("product_id") & is_priced
    )


def _read_sold_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("order_items_fact").filter(
        isnotnull("product_id") & (col("order_quantity") > 0)
    )


def _revenue() -> Column:
    return sum_line_cents("order_quantity", "order_item_price").alias("revenue")


def _order_by_revenue_desc() -> list[Column]:
    return [desc("revenue"), asc("product_id")]
