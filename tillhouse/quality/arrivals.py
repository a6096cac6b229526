"""Detect late-arriving orders, late-arriving customers and corrupted customer ids in staged orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    ltrim,
    regexp_extract,
    struct,
    when,
)

from tillhouse.functions.dates import to_calendar_date, days_between, parse_feed_date
from tillhouse.functions.missing import is_present
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.joins import anti_join, lookup_join, union_all
from tillhouse.operators.upsert import find_inserts
from tillhouse.plans.staged import has_key
from tillhouse.schema import CUSTOMER, LOAD_TIME, ORDER
from tillhouse.sources.warehouse import Warehouse, open_source


def late_order_arrivals(
    spark: SparkSession, source: str, late_after_days: int = 7
) -> DataFrame:
    """Measure the arrival delay of new orders per load day, which shows how far back reports can still change.

    Each order not yet in the fact table is counted once, on its first load day, using that day's earliest order date.
    """
    warehouse = open_source(spark, source)
    order_day = to_calendar_date(parse_feed_date("order_date"))
    # The minimum of this struct gives the order's first load day and the earliest order date loaded that day.
    arrival = struct(
        to_calendar_date(LOAD_TIME).alias("load_day"),
        order_day.isNull(),
        order_day.alias("order_day"),
    )
    orders = warehouse.read(ORDER.staging_table).filter(has_key(ORDER))
    first_arrivals = orders.groupBy("order_id").agg(F.min(arrival).alias("first"))
    delay = days_between("first.order_day", "first.load_day")
    return (
        find_inserts(warehouse.read(ORDER.stored_table), first_arrivals, ORDER.key)
        .groupBy("first.load_day")
        .agg(
            count("*").alias("new_orders"),
            count_if(delay.isNull()).alias("undated_orders"),
            count_if(delay > late_after_days).alias("late_orders"),
            avg(delay).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def late_arriving_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose orders were loaded before their customer record, and count the affected orders.

    A record loaded on the same day is on time. If it never arrived, ``customer_day`` and ``wait_days`` are null.
    """
    warehouse = open_source(spark, source)
    first_load_day = F.min(to_calendar_date(LOAD_TIME))
    orders = (
        warehouse.read(ORDER.staging_table)
        .filter(has_key(ORDER) & is_present("order_customer_id"))
        .withColumnRenamed("order_customer_id", "customer_id")
    )
    unmatched_orders = anti_join(
        orders, warehouse.read(CUSTOMER.stored_table).select("customer_id").distinct()
    )
    orders_by_day = (
        unmatched_orders.groupBy("customer_id", "order_id")
        .agg(first_load_day.alias("order_day"))
        .groupBy("customer_id", "order_day")
        .count()
    )
    arrivals = (
        warehouse.read(CUSTOMER.staging_table)
        .groupBy("customer_id")
        .agg(first_load_day.alias("customer_day"))
    )
    is_customer_late = isnull("customer_day") | (col("order_day") < col("customer_day"))
    return (
        lookup_join(orders_by_day, arrivals, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("order_day").alias("first_order_day"),
            F.min("customer_day").alias("customer_day"),
            datediff(F.min("customer_day"), F.min("order_day")).alias("wait_days"),
            sum_if(is_customer_late, "count").alias("waiting_orders"),
        )
        .filter(col("waiting_orders") > 0)
    )


def repair_drifted_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Map staged orders' customer ids corrupted by type inference, such as ``1234.0``, back to known customers.

    An id is repaired only if exactly one known id has the same numeric value.
    """
    warehouse = open_source(spark, source)
    return find_drifted_ids(warehouse, warehouse.read(ORDER.staging_table))


def find_drifted_ids(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return each unknown ``order_customer_id`` in the orders, with its ``repaired_customer_id`` if there is one."""
    tables = (CUSTOMER.stored_table, CUSTOMER.staging_table)
    known_ids = union_all(
        warehouse.read(name).select(col("customer_id").alias("id")) for name in tables
    )
    referenced_ids = orders.select(
        col("order_customer_id").alias("id"), lit(1).alias("use")
    )
    ids = (
        union_all([known_ids, referenced_ids])
        .filter(is_present("id"))
        .groupBy("id")
        .agg(
            count("use").alias("staged_rows"),
            (count("use") < count("*")).alias("is_known"),
        )
        .withColumn("number", _normalize_numeric_id("id"))
    )
    candidates = (
        ids.filter("is_known")
        .groupBy("number")
        .agg(count("*").alias("candidates"), F.min("id").alias("known_id"))
    )
    return lookup_join(ids.filter(~col("is_known")), candidates, "number").select(
        col("id").alias("order_customer_id"),
        when(col("candidates") == 1, col("known_id")).alias("repaired_customer_id"),
        zero_if_null("candidates").alias("candidates"),
        "staged_rows",
    )


def _normalize_numeric_id(id_column: str) -> Column:
    """Normalize an id like 007 or 7.0 to 7, keeping it as a string to support ids of any length."""
    digits = regexp_extract(id_column, r"\A([0-9]+)(\.0+)?\z", 1)
    return when(digits != "", ltrim(digits, lit("0")))
