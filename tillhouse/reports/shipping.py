"""Reports on delivery lead times and orders in transit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, stack, when

from tillhouse.functions.dates import to_calendar_date, days_between, start_of_month
from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.series import fill_missing_days
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.schema import SHIPPING_METHOD
from tillhouse.sources.warehouse import open_source


def delivery_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Calculate the mean, median and 90th percentile of days from order to delivery per month and shipping method.

    The percentiles are exact. They are computed from a histogram of lead times, which avoids sorting the orders.
    """
    warehouse = open_source(spark, source)
    orders = warehouse.read("order_fact").filter(isnotnull("order_date"))
    group_cols = ["order_month", "shipping_method"]
    days = col("days")
    histogram = (
        with_dimension_values(orders, read_value_dims(warehouse), [SHIPPING_METHOD])
        .withColumns(
            {
                "order_month": start_of_month("order_date"),
                "days": days_between("order_date", "delivery_date"),
            }
        )
        .groupBy(*group_cols, "days")
        .count()
    )
    delivered_count = F.sum(when(days >= 0, col("count")))
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": delivered_count.over(group_window.orderBy(days)),
            "all": delivered_count.over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, days))

    return cumulative_counts.groupBy(*group_cols).agg(
        zero_if_null(delivered_count).alias("delivered"),
        sum_if(days.isNull(), "count").alias("undelivered"),
        sum_if(days < 0, "count").alias("implausible"),
        (sum_if(days >= 0, days * col("count")) / delivered_count).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def orders_in_transit_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and value of orders in transit at the end of each day.

    A running total adds orders on shipment and subtracts them on delivery, which avoids exploding them by day.
    """
    orders = (
        open_source(spark, source).read("order_fact").filter(isnotnull("shipping_date"))
    )
    shipments = (
        orders.groupBy(
            to_calendar_date("shipping_date").alias("shipped_on"),
            to_calendar_date("delivery_date").alias("delivered_on"),
        )
        .agg(count("*").alias("orders"), F.sum(cents("total_price")).alias("amount"))
        .filter(isnull("delivered_on") | (col("delivered_on") >= col("shipped_on")))
    )
    signed_events = stack(lit(2), "shipped_on", lit(1), "delivered_on", lit(-1)).alias(
        "report_day", "sign"
    )
    daily_deltas = (
        shipments.select("orders", "amount", signed_events)
        .filter(isnotnull("report_day"))
        .groupBy("report_day")
        .agg(
            sum_if(col("sign") > 0, "orders").alias("shipped"),
            sum_if(col("sign") < 0, "orders").alias("delivered"),
            F.sum(col("sign") * col("amount")).alias("change"),
        )
    )
    running_window = Window.orderBy("report_day")
    return (
        fill_missing_days(daily_deltas, "report_day")
        .fillna(0)
        .withColumn(
            "in_transit", F.sum(col("shipped") - col("delivered")).over(running_window)
        )
        .withColumn(
            "value_in_transit", from_cents(F.sum("change").over(running_window))
        )
        .drop("change")
    )
