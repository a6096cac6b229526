"""Reports on net revenue, cancellation and return rates, and outstanding receivables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.dates import to_calendar_date, days_between
from tillhouse.functions.missing import is_present
from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.lookups import get_order_statuses
from tillhouse.schema import ORDER
from tillhouse.sources.warehouse import Warehouse, open_source

# Inclusive upper bounds of the aging buckets, in days. The final bucket is open-ended.
_AGE_BUCKET_LIMITS = (30, 60, 90)


def net_revenue_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Split each customer's gross revenue into cancelled, returned and net revenue, highest net revenue first.

    Every order fact row is classified by its order's latest archived or staged status. Rows without one count as net.
    """
    warehouse = open_source(spark, source)
    orders = warehouse.read("order_fact").withColumn("amount", cents("total_price"))
    revenue_filters = {
        "cancelled_revenue": _is_cancelled(),
        "returned_revenue": _is_returned(),
        "net_revenue": _is_not_cancelled_or_returned(),
    }
    return (
        lookup_join(orders, _read_order_statuses(warehouse), "order_id")
        .groupBy("customer_id")
        .agg(
            count_if(_is_not_cancelled_or_returned()).alias("kept_orders"),
            from_cents(zero_if_null(F.sum("amount"))).alias("gross_revenue"),
            *[
                from_cents(sum_if(condition, "amount")).alias(name)
                for name, condition in revenue_filters.items()
            ],
        )
        .orderBy(desc("net_revenue"))
    )


def product_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Calculate each product's cancellation rate over ordered units and return rate over non-cancelled units.

    Only lines with a positive quantity and a known order status are included.
    """
    warehouse = open_source(spark, source)
    lines = warehouse.read("order_items_fact").filter(
        isnotnull("product_id") & (col("order_quantity") > 0)
    )
    unit_totals = (
        lookup_join(lines, _read_order_statuses(warehouse), "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("order_quantity").alias("ordered_units"),
            sum_if(_is_cancelled(), "order_quantity").alias("cancelled_units"),
            sum_if(_is_returned(), "order_quantity").alias("returned_units"),
            count_distinct(when(_is_returned(), col("order_id"))).alias(
                "returned_orders"
            ),
        )
    )
    ordered = col("ordered_units")
    cancelled = col("cancelled_units")
    rates = {
        "cancel_rate": cancelled / ordered,
        "return_rate": try_divide("returned_units", ordered - cancelled),
    }
    return unit_totals.withColumns(rates)


def receivables_aging(
    spark: SparkSession, source: str, day: date = REPORT_DAY - timedelta(days=1)
) -> DataFrame:
    """Sum each customer's unpaid orders by aging bucket, as of the end of ``day``.

    Each order counts once, with its earliest dates and maximum price, unless it is archived as cancelled or returned.
    """
    warehouse = open_source(spark, source)
    orders = (
        warehouse.read("order_fact")
        .filter(is_present("order_id"))
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max(cents("total_price")).alias("amount"),
            days_between(F.min("order_date"), lit(day)).alias("age"),
            count_if(to_calendar_date("payment_date") <= day).alias("payments"),
        )
    )
    unpaid = orders.filter(
        (col("age") >= 0) & (col("amount") > 0) & (col("payments") == 0)
    )
    lower_bounds = [0, *(limit + 1 for limit in _AGE_BUCKET_LIMITS)]
    buckets = {
        f"amount_{start}_{end}": col("age").between(start, end)
        for start, end in zip(lower_bounds, _AGE_BUCKET_LIMITS)
    }
    buckets[f"amount_over_{_AGE_BUCKET_LIMITS[-1]}"] = (
        col("age") > _AGE_BUCKET_LIMITS[-1]
    )
    return (
        unpaid.join(
            get_order_statuses(warehouse.read("order_archive")), "order_id", "left"
        )
        .filter(_is_not_cancelled_or_returned())
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_orders"),
            F.max("age").alias("oldest_days"),
            from_cents(F.sum("amount")).alias("open_amount"),
            *[
                from_cents(sum_if(condition, "amount")).alias(name)
                for name, condition in buckets.items()
            ],
        )
    )


def _read_order_statuses(warehouse: Warehouse) -> DataFrame:
    return get_order_statuses(
        warehouse.read("order_archive"), warehouse.read(ORDER.staging_table)
    )


def _is_cancelled() -> Column:
    return col("status") == "cancelled"


def _is_returned() -> Column:
    return col("status").isin("returned", "refunded")


def _is_not_cancelled_or_returned() -> Column:
    return isnull("status") | ~(_is_cancelled() | _is_returned())
