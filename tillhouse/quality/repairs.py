"""Repair defects that earlier loads left in the order fact: duplicate orders or row IDs, and missing customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from tillhouse.functions.missing import finite
from tillhouse.operators.joins import semi_join, anti_join, lookup_join, union_all
from tillhouse.operators.running import with_row_number
from tillhouse.operators.winners import top_n_per_key
from tillhouse.plans.orders import UNRESOLVED_CUSTOMERS_TABLE, with_current_customer
from tillhouse.plans.staged import append_to_side_table, get_latest_records
from tillhouse.quality.arrivals import find_drifted_ids
from tillhouse.schema import LOAD_TIME, ORDER
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_target

REMOVED_ORDER_ROWS_TABLE = "order_fact_removed"


def order_fact_renumber(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign unique, gapless surrogate keys to the order fact in date order and return the old-to-new key mapping.

    Ties are broken by order ID, then by the old key. Nulls sort last.
    """
    warehouse = open_target(spark, source, target)
    stored = warehouse.read("order_fact")
    # Use the scan position as a tiebreaker so that large groups of identical rows can be split across partitions.
    rows = stored.withColumnRenamed("order_fact_id", "old_order_fact_id").withColumn(
        "place_in_scan", monotonically_increasing_id()
    )
    sort_order = [
        asc_nulls_last(name)
        for name in ("order_date", "order_id", "old_order_fact_id", "place_in_scan")
    ]
    numbered = with_row_number(rows, "number", Scratch(spark), sort_order)
    renumbered = numbered.withColumn("order_fact_id", col("number").cast("string"))
    warehouse.replace("order_fact", renumbered.select(*stored.columns), in_order=True)
    return renumbered.select(
        "order_fact_id", "old_order_fact_id", "order_id", "order_date"
    )


def order_fact_deduplicate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate by order ID, move duplicates and null-key rows to a side table, and return the remaining rows.

    The row with the highest values, compared in column order, is kept. Ties go to the lowest ``order_fact_id``. Only
    rows with a duplicate order ID are ranked; all others pass through.
    """
    warehouse = open_target(spark, source, target)
    scratch = Scratch(spark)
    stored = warehouse.read("order_fact").withColumn(
        "total_price", finite("total_price")
    )
    keyed_rows = stored.filter(isnotnull("order_id"))
    null_key_rows = stored.filter(isnull("order_id"))
    duplicate_counts = keyed_rows.groupBy("order_id").agg(
        (count("*") - 1).alias("removed_rows")
    )
    duplicate_keys = scratch.save(duplicate_counts.filter(col("removed_rows") > 0))

    candidates = semi_join(keyed_rows, duplicate_keys.select("order_id"))
    candidates = scratch.save(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    sort_order = [
        *[desc(name) for name in stored.drop("order_fact_id", "order_id").columns],
        "order_fact_id",
        "row",
    ]
    deduplicated = top_n_per_key(candidates, ["order_id"], sort_order, 1)
    removed = [
        candidates.join(deduplicated.select("row"), "row", "left_anti")
        .drop("row")
        .withColumn("reason", lit("repeated order")),
        null_key_rows.withColumn("reason", lit("no order id")),
    ]
    # Write the side table first so that no rows are lost if the job fails between the two writes.
    append_to_side_table(warehouse, REMOVED_ORDER_ROWS_TABLE, union_all(removed))
    unique_rows = anti_join(keyed_rows, duplicate_keys.select("order_id"))
    warehouse.replace(
        "order_fact", unique_rows.unionByName(deduplicated.select(*stored.columns))
    )
    return lookup_join(warehouse.read("order_fact"), duplicate_keys, "order_id").fillna(
        {"removed_rows": 0}
    )


def order_fact_backfill_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill null customer IDs from each order's latest staged record and return the updated orders.

    The customer ID is null if the order arrived before its customer or referenced a drifted ID such as ``1234.0``.
    The record may be in staging, in the unresolved customers table from an earlier merge, or in ``order_archive``.
    The customer must now have a current version. Non-null keys and all other columns are left unchanged.
    """
    warehouse = open_target(spark, source, target)
    unresolved_orders = warehouse.read("order_fact").filter(isnull("customer_id"))
    tables = filter(
        warehouse.exists,
        (ORDER.staging_table, UNRESOLVED_CUSTOMERS_TABLE, "order_archive"),
    )
    customer_refs = union_all(
        warehouse.read(name).select("order_id", "order_customer_id", LOAD_TIME)
        for name in tables
    )
    latest_refs = (
        get_latest_records(customer_refs, ORDER)
        .withColumn("staged_customer_id", col("order_customer_id"))
        .join(
            unresolved_orders.groupBy("order_id").agg(count("*").alias("filled_rows")),
            "order_id",
        )
    )
    repaired_refs = lookup_join(
        latest_refs, find_drifted_ids(warehouse, latest_refs), "order_customer_id"
    ).withColumn(
        "order_customer_id", coalesce("repaired_customer_id", "order_customer_id")
    )
    resolved = with_current_customer(
        repaired_refs, warehouse.read("customer_dim")
    ).filter(isnotnull("customer_id"))
    updates = Scratch(spark).save(
        resolved.select("order_id", "staged_customer_id", "customer_id", "filled_rows")
    )

    def fill_customer_ids(stored: DataFrame) -> DataFrame:
        matched = lookup_join(
            stored,
            updates.select("order_id", col("customer_id").alias("found_id")),
            "order_id",
        )
        return matched.withColumn(
            "customer_id", coalesce("customer_id", "found_id")
        ).drop("found_id")

    warehouse.rewrite("order_fact", updates.select("order_id"), fill_customer_ids)
    return updates
