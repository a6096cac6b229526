"""Approximate reports using sketches, so memory and shuffle size don't grow with orders, customers or products."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tillhouse.functions.dates import to_calendar_date, start_of_month
from tillhouse.functions.missing import finite
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.series import fill_missing_days
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.schema import PAYMENT_METHOD
from tillhouse.sources.warehouse import open_source

# 2**14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy, i.e. one row in 2,000.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with k counters has a maximum error of 2.7 / k of the row count.
_COUNTERS_PER_SHARE = 12


def approx_active_customers(
    spark: SparkSession, source: str, period_days: int = 30
) -> DataFrame:
    """Estimate the distinct customers who ordered in each day's trailing window by merging daily HLL sketches."""
    orders = (
        open_source(spark, source)
        .read("order_fact")
        .filter(isnotnull("customer_id") & isnotnull("order_date"))
    )
    # Hash the ID first because the sketch ignores empty strings.
    daily_sketches = orders.groupBy(
        to_calendar_date("order_date").alias("order_day")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"),
    )
    trailing_window = Window.orderBy("order_day").rowsBetween(1 - period_days, 0)
    return fill_missing_days(daily_sketches, "order_day").select(
        "order_day",
        zero_if_null(F.sum("orders").over(trailing_window)).alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "active_customers"
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the order value per month and payment method.

    Each estimate is an actual price from the group, and ``order_count`` is exact.
    """
    warehouse = open_source(spark, source)
    orders = warehouse.read("order_fact").filter(
        isnotnull("order_date") & finite("total_price").isNotNull()
    )
    quantiles = percentile_approx(
        "total_price", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        with_dimension_values(orders, read_value_dims(warehouse), [PAYMENT_METHOD])
        .groupBy(start_of_month("order_date").alias("order_month"), "payment_method")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(_PERCENTILES)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "order_value"))
        .select(
            "order_month", "payment_method", "percentile", "order_count", "order_value"
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Return the products that account for more than ``share`` of all order lines, with estimated counts.

    Uses a single-pass frequent-items sketch, which never undercounts and overcounts by at most a quarter of ``share``.
    """
    lines = (
        open_source(spark, source)
        .read("order_items_fact")
        .select("product_id")
        .dropna()
    )
    top_k = expr(
        f"approx_top_k(product_id, {ceil(2 / share)}, {ceil(_COUNTERS_PER_SHARE / share)})"
    )
    return (
        lines.agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("product_id", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") > col("total_lines") * share)
    )
