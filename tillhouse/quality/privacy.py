"""Erase personally identifiable information (PII) that no longer needs to be retained."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.defaults import INACTIVE_SINCE
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import anti_join, lookup_join, union_all
from tillhouse.plans.staged import append_to_side_table
from tillhouse.schema import CUSTOMER, ORDER
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_target

log = logging.getLogger(__name__)

ERASURE_LOG_TABLE = "erasure_log"
# Maps each table with PII to its row count column in the erasure log and the columns to erase.
_PII_BY_TABLE = {
    CUSTOMER.stored_table: ("version_rows", CUSTOMER.attributes),
    CUSTOMER.staging_table: ("staged_rows", CUSTOMER.attributes),
    ORDER.stored_table: ("order_rows", ["shipping_address", "billing_address"]),
}


def erase_inactive_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = INACTIVE_SINCE,
) -> DataFrame:
    """Null out all names, contact details and addresses of inactive customers, and log the affected row counts.

    A customer is inactive if they existed before the cutoff, have no staged orders, and have no stored orders that are
    undated or dated on or after the cutoff. No rows are deleted, no measures change, and the job is idempotent.

    A new target never contains the erased values. If the tables already existed, their superseded files still do,
    because jobs never delete earlier output. Delete the files listed by ``Warehouse.unused_files`` to purge them.
    """
    warehouse = open_target(spark, source, target)
    inactive = Scratch(spark).save(_find_inactive_customers(warehouse, cutoff))
    warehouse.create(ERASURE_LOG_TABLE, inactive.schema)
    has_pii = (
        greatest(*[count_column for count_column, _ in _PII_BY_TABLE.values()]) > 0
    )
    unlogged = anti_join(
        inactive.filter(~has_pii),
        warehouse.read(ERASURE_LOG_TABLE).select("customer_id"),
    )
    # Write the log first, because the affected row counts can't be recomputed after the erasure.
    append_to_side_table(
        warehouse, ERASURE_LOG_TABLE, inactive.filter(has_pii).union(unlogged)
    )
    run_concurrently(
        spark,
        [partial(_erase_pii, warehouse, table, inactive) for table in _PII_BY_TABLE],
    )
    return inactive


def _find_inactive_customers(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Find inactive customers in one aggregation over all four tables, so partial aggregation reduces skewed keys."""

    def read_with_pii_flag(table: str, *extra_columns: Column | str) -> DataFrame:
        count_column, pii_columns = _PII_BY_TABLE[table]
        return warehouse.read(table).select(
            "customer_id",
            _any_not_null(pii_columns).cast("int").alias(count_column),
            *extra_columns,
        )

    is_recent = coalesce(
        col("order_date") >= timestamp_literal(cutoff), lit(True)
    ).alias("is_active")
    staged_orders = warehouse.read(ORDER.staging_table).select(
        col("order_customer_id").alias("customer_id")
    )
    dfs = [
        read_with_pii_flag(CUSTOMER.stored_table, "start_date"),
        read_with_pii_flag(CUSTOMER.staging_table),
        read_with_pii_flag(ORDER.stored_table, "order_date", is_recent),
        staged_orders.withColumn("is_active", lit(True)),
    ]
    is_inactive = (F.min("start_date") < timestamp_literal(cutoff)) & (
        count_if("is_active") == 0
    )
    counts = [
        zero_if_null(F.sum(count_column)).alias(count_column)
        for count_column, _ in _PII_BY_TABLE.values()
    ]
    by_customer = union_all(dfs).filter(isnotnull("customer_id")).groupBy("customer_id")
    summary = by_customer.agg(
        is_inactive.alias("is_inactive"),
        F.max("order_date").alias("last_order_date"),
        *counts,
    )
    return summary.filter("is_inactive").drop("is_inactive")


def _erase_pii(warehouse: Warehouse, table: str, inactive: DataFrame) -> None:
    count_column, pii_columns = _PII_BY_TABLE[table]
    affected = inactive.filter(col(count_column) > 0).select(
        "customer_id", count_column
    )

    def nullify_pii(stored: DataFrame) -> DataFrame:
        redacted_columns = {
            name: when(isnull(count_column), col(name)) for name in pii_columns
        }
        return (
            lookup_join(stored, affected, "customer_id")
            .withColumns(redacted_columns)
            .drop(count_column)
        )

    if affected.isEmpty():
        warehouse.adopt(table)
    else:
        warehouse.rewrite(table, affected.select("customer_id"), nullify_pii)
    if unused_files := warehouse.unused_files(table):
        log.warning(
            "%d replaced files of %s may hold erased values, such as %s",
            len(unused_files),
            table,
            unused_files[0],
        )


def _any_not_null(column_names: Sequence[str]) -> Column:
    return coalesce(*column_names).isNotNull()
