"""Consistency checks across the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.missing import finite
from tillhouse.functions.money import cents, from_cents, sum_line_cents
from tillhouse.functions.numbers import zero_if_null, sum_if
from tillhouse.operators.joins import union_all
from tillhouse.operators.versions import is_current
from tillhouse.operators.winners import find_duplicate_keys
from tillhouse.schema import (
    CUSTOMER,
    FEEDS,
    ORDER_FACT_DIMENSIONS,
    VALIDITY_SCHEMA,
    Feed,
)
from tillhouse.sources.warehouse import Warehouse, open_source

# Maps each foreign key column to its (child table, parent table) pairs.
FOREIGN_KEYS = {
    "customer_id": [("order_fact", "customer_dim")],
    **{
        dimension.id_column: [("order_fact", dimension.table)]
        for dimension in ORDER_FACT_DIMENSIONS
    },
    "order_id": [
        ("order_fact", "order_items_fact"),
        ("order_items_fact", "order_fact"),
    ],
    "product_id": [
        ("order_items_fact", "product_dim"),
        ("inventory_fact", "product_dim"),
    ],
}


def referential_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count fact rows with a null or orphaned foreign key for each relationship in the warehouse.

    ``orphan_keys`` counts the distinct keys among ``orphan_rows``. Any version of a customer counts as a match.
    """
    warehouse = open_source(spark, source)
    return union_all(
        _audit_foreign_key(warehouse, key, relations)
        for key, relations in FOREIGN_KEYS.items()
    )


def _audit_foreign_key(
    warehouse: Warehouse, key: str, relations: list[tuple[str, str]]
) -> DataFrame:
    """Audit all relationships on a key in a single shuffle by counting each key value per table."""
    tables = sorted({table for relation in relations for table in relation})
    occurrences = union_all(
        warehouse.read(table).select(key, lit(True).alias(table)) for table in tables
    )
    counts = occurrences.groupBy(key).agg(
        *[count(table).alias(table) for table in tables]
    )

    def build_metrics(child_table: str, parent_table: str) -> Column:
        is_orphan = isnotnull(key) & (col(child_table) > 0) & (col(parent_table) == 0)
        return struct(
            lit(f"{child_table}.{key}").alias("relation"),
            zero_if_null(F.sum(child_table)).alias("row_count"),
            sum_if(isnull(key), child_table).alias("null_rows"),
            sum_if(is_orphan, child_table).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return counts.agg(
        array(*[build_metrics(*relation) for relation in relations]).alias("all")
    ).select(inline("all"))


def stored_key_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate keys in the stored tables, which cause double counting in reports.

    ``conflicting_keys`` have rows that differ and need manual resolution. For customers, only current rows are checked.
    """
    warehouse = open_source(spark, source)

    def count_duplicates(feed: Feed) -> DataFrame:
        stored = warehouse.read(
            feed.stored_table, where=is_current() if feed == CUSTOMER else None
        )
        rows = stored.drop("order_fact_id", *VALIDITY_SCHEMA.names).dropna(
            subset=feed.key
        )
        return find_duplicate_keys(rows, feed.key).agg(
            lit(feed.stored_table).alias("table_name"),
            count("*").alias("repeated_keys"),
            zero_if_null(F.sum(col("row_count") - 1)).alias("surplus_rows"),
            count_if(col("variant_count") > 1).alias("conflicting_keys"),
        )

    return union_all(map(count_duplicates, FEEDS))


def order_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose total differs from the sum of their lines, orders without lines, and orphaned lines.

    Totals are compared in cents. An order is ``unpriced`` if its total or the amount of any line is unknown. Orders
    that reconcile are omitted.
    """
    warehouse = open_source(spark, source)
    is_unpriced = isnull("order_quantity") | finite("order_item_price").isNull()
    orders = (
        warehouse.read("order_fact")
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max(cents("total_price")).alias("order_total"),
            lit(True).alias("is_stored"),
        )
    )
    lines = (
        warehouse.read("order_items_fact")
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            sum_line_cents("order_quantity", "order_item_price").alias("line_total"),
            count("*").alias("lines"),
            bool_or(is_unpriced).alias("has_unpriced_line"),
        )
    )
    finding = (
        when(isnull("is_stored"), "no_order")
        .when(isnull("lines"), "no_lines")
        .when(isnull("order_total") | col("has_unpriced_line"), "unpriced")
        .when(col("order_total") != col("line_total"), "mismatch")
    )
    return (
        orders.join(lines, "order_id", "full")
        .filter(finding.isNotNull())
        .select(
            "order_id",
            finding.alias("finding"),
            from_cents("order_total").alias("order_total"),
            from_cents("line_total").alias("line_total"),
            zero_if_null("lines").alias("line_count"),
        )
    )
