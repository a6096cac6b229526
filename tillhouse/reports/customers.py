"""Customer revenue and loyalty reports. Orders are aggregated per customer before any join or ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.dates import days_between, timestamp_literal, start_of_month
from tillhouse.functions.money import cents, from_cents, sum_prices
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_preceding_sum
from tillhouse.operators.versions import is_current
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source

_RFM_BUCKETS = 5


def revenue_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return total revenue per customer, highest first.

    All stored rows are included regardless of status. Orders with a null customer ID form one group.
    """
    return _aggregate_customer_revenue(
        open_source(spark, source).read("order_fact")
    ).orderBy(desc("total_revenue"))


def average_order_value_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the average order value per customer, highest first.

    Orders without a valid price still count as orders. The result is null if a customer has no prices or no order IDs.
    """
    average = try_divide(sum_prices("total_price"), count("order_id")).alias(
        "average_order_value"
    )
    orders = open_source(spark, source).read("order_fact")
    return (
        orders.groupBy("customer_id").agg(average).orderBy(desc("average_order_value"))
    )


def customer_spend_with_names(
    spark: SparkSession, source: str, current_only: bool = False
) -> DataFrame:
    """List each customer's current and historical names with their total spend, which is null if they never ordered.

    The column is named ``average_order_value`` for compatibility with existing dashboards but has always held the total.
    """
    warehouse = open_source(spark, source)
    versions = warehouse.read(
        "customer_dim", where=is_current() if current_only else None
    )
    spend = _aggregate_customer_revenue(warehouse.read("order_fact")).withColumnRenamed(
        "total_revenue", "average_order_value"
    )
    names = versions.select("customer_id", "customer_name").distinct()
    return lookup_join(names, spend, "customer_id").orderBy("customer_id")


def _aggregate_customer_revenue(order_fact: DataFrame) -> DataFrame:
    return order_fact.groupBy("customer_id").agg(
        sum_prices("total_price").alias("total_revenue")
    )


def compute_rfm(order_fact: DataFrame, day: date) -> DataFrame:
    """Compute each customer's recency in days, order count and exact revenue from orders placed before ``day``."""
    return (
        order_fact.filter(
            isnotnull("customer_id") & (col("order_date") < timestamp_literal(day))
        )
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), timestamp_literal(day)).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            from_cents(zero_if_null(F.sum(cents("total_price")))).alias("revenue"),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, source: str, day: date = REPORT_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue by exact percentile rank.

    Only distinct values are ranked. This gives a minimum threshold for each score, which customers are compared to.
    """
    customers = Scratch(spark).save(
        compute_rfm(open_source(spark, source).read("order_fact"), day)
    )
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    with Scratch(spark) as scratch:
        value_counts = values.groupBy("measure", "value").count()
        ranked = with_preceding_sum(
            value_counts, ["measure"], ["value"], scratch, beaten=col("count")
        )
        score = expr(f"1 + {_RFM_BUCKETS} * beaten div {customers.count()}").alias(
            "score"
        )
        thresholds = (
            ranked.groupBy("measure", score)
            .agg(F.min("value").alias("least"))
            .collect()
        )

    def compute_score(measure: str) -> Column:
        eligible_scores = [
            when(measures[measure] >= row.least, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *eligible_scores))

    return customers.withColumns(
        {measure: compute_score(measure) for measure in measures}
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each monthly cohort of new customers that orders again in each later month.

    Window inputs are pre-aggregated: first to one row per customer and month, then to one row per cohort month.
    """
    orders = (
        open_source(spark, source)
        .read("order_fact")
        .filter(isnotnull("customer_id") & isnotnull("order_date"))
    )
    activity = (
        orders.select("customer_id", start_of_month("order_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = activity.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "count"))).alias("active"),
        F.max(F.max("month")).over(Window.partitionBy()).alias("last_month"),
    )
    months = cohorts.select(
        "*", posexplode(expr("sequence(cohort_month, last_month, interval 1 month)"))
    )
    cohort_size = col("active")[col("cohort_month")]
    active_customers = zero_if_null(try_element_at("active", "col"))
    return months.select(
        "cohort_month",
        col("pos").alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_customers.alias("active_customers"),
        (active_customers / cohort_size).alias("retention"),
    )
