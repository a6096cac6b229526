"""Revenue reports by date, payment method and shipping method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    equal_null,
    isnotnull,
    lag,
    row_number,
)

from tillhouse.functions.dates import to_calendar_date, start_of_month
from tillhouse.functions.money import cents, from_cents, sum_prices
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.series import fill_missing_days
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.schema import PAYMENT_METHOD, SHIPPING_METHOD
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.warehouse import open_source


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per calendar day with trailing seven-day and month-to-date totals.

    Days without orders are zero-filled, and undated orders are excluded.
    """
    orders = (
        open_source(spark, source).read("order_fact").filter(isnotnull("order_date"))
    )
    daily_totals = orders.groupBy(
        to_calendar_date("order_date").alias("order_day")
    ).agg(count("*").alias("orders"), F.sum(cents("total_price")).alias("amount"))
    revenue = zero_if_null("amount")
    trailing_7d_window = Window.orderBy("order_day").rowsBetween(-6, 0)
    month_to_date_window = Window.partitionBy(start_of_month("order_day")).orderBy(
        "order_day"
    )
    return fill_missing_days(daily_totals, "order_day").select(
        "order_day",
        zero_if_null("orders").alias("order_count"),
        from_cents(revenue).alias("revenue"),
        from_cents(F.sum(revenue).over(trailing_7d_window)).alias("revenue_7d"),
        from_cents(F.sum(revenue).over(month_to_date_window)).alias(
            "revenue_month_to_date"
        ),
    )


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and customers and sum revenue by month, payment method and shipping method, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Orders are
    pre-aggregated by customer and dimensions. Distinct customers are counted by flagging one row per customer in each
    group, so the cube's aggregation state holds no customer IDs.
    """
    warehouse = open_source(spark, source)
    orders = with_dimension_values(
        warehouse.read("order_fact"),
        read_value_dims(warehouse),
        [PAYMENT_METHOD, SHIPPING_METHOD],
    )
    cube_cols = ["order_month", "payment_method", "shipping_method"]
    # Pre-aggregate to one row per customer and dimension combination, regardless of order count.
    per_customer = (
        orders.withColumn("order_month", start_of_month("order_date"))
        .groupBy(*cube_cols, "customer_id")
        .agg(count("*").alias("orders"), sum_prices("total_price").alias("amount"))
        .repartition(get_shuffle_partitions(spark), "customer_id")
    )
    first_row_flags = {
        f"is_first_{grouping_id}": is_first
        for grouping_id, is_first in sorted(
            _first_customer_row_flags(cube_cols).items()
        )
    }
    grouping_id = F.grouping_id().cast("int")
    return (
        per_customer.withColumns(first_row_flags)
        .cube(*cube_cols)
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            array(*map(count_if, first_row_flags))[grouping_id].alias("customer_count"),
            sum_prices("amount").alias("revenue"),
        )
        .select("rolled_up", *cube_cols, "order_count", "customer_count", "revenue")
    )


def _first_customer_row_flags(cube_cols: list[str]) -> dict[int, Column]:
    """Map each grouping ID to a flag marking a customer's first row in each group. Null customers are never flagged.

    Every grouping set is a prefix of some rotation of the three columns, so three sorts cover all eight sets.
    """
    flags = {}
    for offset in range(len(cube_cols)):
        sort_cols = cube_cols[offset:] + cube_cols[:offset]
        window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        grouping_id, is_first = 2 ** len(cube_cols) - 1, row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for name in sort_cols:
            grouping_id -= 2 ** cube_cols[::-1].index(name)
            is_first |= ~equal_null(name, lag(name).over(window))
            flags.setdefault(grouping_id, is_first)
    return {
        grouping_id: is_first & isnotnull("customer_id")
        for grouping_id, is_first in flags.items()
    }
