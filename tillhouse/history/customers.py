"""Query, audit and repair the SCD Type 2 customer dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.defaults import HISTORY_TIME
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.missing import nan_to_null
from tillhouse.functions.numbers import sum_if
from tillhouse.operators.intervals import with_version_as_of
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_preceding_max
from tillhouse.operators.runs import collapse_runs
from tillhouse.operators.versions import is_current, validity_columns
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import append_to_side_table
from tillhouse.schema import CUSTOMER
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_source, open_target

CUSTOMERS_WITHOUT_ID = "customer_dim_without_id"


def customer_dim_as_of(
    spark: SparkSession, source: str, time: datetime = HISTORY_TIME
) -> DataFrame:
    """Return each customer's version as of ``time``. If versions overlap, use the one with the latest start date."""
    is_valid = (col("start_date") <= timestamp_literal(time)) & (
        isnull("end_date") | (col("end_date") > timestamp_literal(time))
    )
    valid_versions = (
        _read_customers_with_id(open_source(spark, source))
        .filter(is_valid)
        .select(*CUSTOMER.columns, "start_date")
    )
    return greatest_per_key(
        valid_versions, CUSTOMER.key, first_by=["start_date"], valid_rows=count("*")
    )


def orders_with_customer_at_order_date(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to its customer's name and email as of the order date.

    Each order row is returned exactly once. If versions overlap, the one with the latest start date is used. Orders
    with no matching version get nulls.
    """
    warehouse = open_source(spark, source)
    orders = warehouse.read("order_fact").select(
        "order_fact_id", "order_id", "customer_id", "order_date"
    )
    versions = warehouse.read("customer_dim").drop("customer_phone", "current_flag")
    return with_version_as_of(orders, versions, "customer_id", "order_date").select(
        *orders.columns,
        "version.customer_name",
        "version.customer_email",
        col("version.start_date").alias("version_start"),
    )


def customer_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer attribute change, with its timestamp and the old and new values.

    Each version is compared with the previous one by start date, regardless of flags and gaps. Comparisons are
    sensitive to case and whitespace.
    """

    def build_change_struct(attribute: str) -> Column:
        old_value = col("previous")[attribute]
        new_value = col(attribute)
        return struct(
            lit(attribute).alias("attribute"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    changes = map(build_change_struct, CUSTOMER.attributes)
    return (
        _get_changed_versions(_read_customers_with_id(open_source(spark, source)))
        .filter(isnotnull("previous"))
        .select(
            "customer_id",
            col("start_date").alias("changed_at"),
            inline(array(*changes)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def customer_dim_compact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the customer history: drop duplicate and unchanged versions, and fix gaps and overlaps.

    In the result, each version ends where the next starts, and only an open-ended final version is current. Rows with
    a null customer ID are moved to a side table.
    """
    warehouse = open_target(spark, source, target)
    customers = _read_customers_with_id(warehouse)
    latest_versions = greatest_per_key(
        customers.select("customer_id", "start_date", "end_date"),
        CUSTOMER.key,
        first_by=["start_date", _end_sort_key()],
    )
    last_end = when(isnotnull("end_date"), greatest("start_date", "end_date"))
    versions = lookup_join(
        _get_changed_versions(customers),
        latest_versions.select("customer_id", last_end.alias("last_end")),
        "customer_id",
    )
    period_columns = validity_columns(
        col("start_date"), coalesce("next.start_date", "last_end")
    )
    append_to_side_table(
        warehouse,
        CUSTOMERS_WITHOUT_ID,
        warehouse.read("customer_dim").filter(isnull("customer_id")),
    )
    warehouse.replace(
        "customer_dim", versions.select(*CUSTOMER.columns, *period_columns)
    )
    return warehouse.read("customer_dim")


def customer_dim_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find customers without exactly one current row, or with duplicates, overlaps, gaps, reversed dates or bad flags.

    Each violation type is counted in its own column. Zero-length periods neither overlap nor fill a gap.
    """
    customers = _read_customers_with_id(open_source(spark, source))
    violation_exprs = {
        "repeated_rows": F.sum(col("count") - 1),
        "flag_mismatches": sum_if(col("current_flag") != isnull("end_date"), "count"),
        "reversed_rows": sum_if(col("end_date") < col("start_date"), "count"),
    }
    counts = (
        customers.groupBy(*customers.columns)
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(is_current(), "count").alias("current_rows"),
            *[expr.alias(name) for name, expr in violation_exprs.items()],
        )
    )
    audit_results = counts.join(
        _find_overlaps_and_gaps(customers), "customer_id", "left"
    ).fillna(0)
    return audit_results.filter(
        (col("current_rows") != 1)
        | (greatest(*violation_exprs, "overlap_count", "gap_count") > 0)
    )


def _find_overlaps_and_gaps(customers: DataFrame) -> DataFrame:
    """Count overlaps and gaps per customer by comparing each distinct period's start with the latest preceding end."""
    periods = customers.filter(
        isnull("end_date") | (col("end_date") > col("start_date"))
    )
    periods = (
        periods.select("customer_id", "start_date", "end_date")
        .distinct()
        .withColumn("end", _end_sort_key())
    )
    periods_with_max_end = with_preceding_max(
        periods,
        CUSTOMER.key,
        ["start_date", "end"],
        Scratch(customers.sparkSession),
        reached=col("end"),
    )
    start_key = struct(lit(False).alias("is_open"), col("start_date").alias("end_date"))
    return periods_with_max_end.groupBy("customer_id").agg(
        count_if(start_key < col("reached")).alias("overlap_count"),
        count_if(start_key > col("reached")).alias("gap_count"),
    )


def _get_changed_versions(customers: DataFrame) -> DataFrame:
    """Return the versions where a customer's attributes change. Break start date ties by the latest end date."""
    cleaned = customers.drop("current_flag").withColumns(
        {name: nan_to_null(name) for name in CUSTOMER.attributes}
    )
    deduplicated = greatest_per_key(
        cleaned, [*CUSTOMER.key, "start_date"], first_by=[_end_sort_key()]
    )
    return collapse_runs(deduplicated, CUSTOMER.key, "start_date", CUSTOMER.attributes)


def _read_customers_with_id(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("customer_dim").filter(isnotnull("customer_id"))


def _end_sort_key() -> Column:
    """Build an ``end_date`` sort key that orders open-ended versions last."""
    return struct(isnull("end_date").alias("is_open"), "end_date")
