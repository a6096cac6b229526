"""Materialized data marts that save analysts from joining or aggregating the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.functions.missing import finite
from tillhouse.functions.money import cents, from_cents
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import semi_join, anti_join, lookup_join, union_all
from tillhouse.operators.summaries import apply_deltas, summarize
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.customers import get_current_names
from tillhouse.plans.orders import with_current_customer
from tillhouse.plans.staged import get_latest_records
from tillhouse.plans.values import read_value_dims, with_dimension_values
from tillhouse.schema import ORDER, PAYMENT_METHOD
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_target

ORDER_LINE_MART_TABLE = "order_line_mart"
REVENUE_SUMMARY_TABLE = "revenue_per_customer_summary"
_LAST_TOUCHED_TABLE = "revenue_per_customer_touched"


def order_line_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a denormalized table of order lines with their order, customer, payment method and category.

    Each line appears once: lookups are deduplicated to the greatest row per key, and unmatched keys yield nulls.
    The table is partitioned by order month.
    """
    warehouse = open_target(spark, source, target)
    order_rows = warehouse.read("order_fact").select(
        "order_id", "order_date", "customer_id", "payment_method_id"
    )
    # Join customers and payment methods at the order grain, since there are fewer orders than lines.
    orders = with_dimension_values(
        greatest_per_key(order_rows, ORDER.key),
        read_value_dims(warehouse),
        [PAYMENT_METHOD],
    )
    orders = lookup_join(
        orders, get_current_names(warehouse.read("customer_dim")), "customer_id"
    )
    category = F.max("product_category").alias("product_category")
    products = warehouse.read("product_dim").groupBy("product_id").agg(category)
    lines = lookup_join(
        lookup_join(warehouse.read("order_items_fact"), products, "product_id"),
        orders,
        "order_id",
    )
    mart = lines.select(
        "order_id",
        "product_id",
        "order_quantity",
        (col("order_quantity") * finite("order_item_price")).alias("line_amount"),
        "order_date",
        "customer_id",
        "customer_name",
        "payment_method",
        "product_category",
    )
    warehouse.replace(ORDER_LINE_MART_TABLE, mart)
    return warehouse.read(ORDER_LINE_MART_TABLE)


def revenue_per_customer_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply staged orders to the customer revenue summary and return before and after totals for affected customers.

    Run this for every batch before merging its orders, while the fact table still holds their previous customers.
    The first run builds the summary. Affected customers are recomputed from the fact table and staged orders, as are
    those from the previous run, whose orders may never have been merged. This makes the refresh idempotent.
    """
    warehouse = open_target(spark, source, target)
    existing = warehouse.read("order_fact").select(
        "order_id", "customer_id", cents("total_price").alias("amount")
    )
    warehouse.create(_LAST_TOUCHED_TABLE, existing.select("customer_id").schema)
    if not warehouse.exists(REVENUE_SUMMARY_TABLE):
        warehouse.replace(REVENUE_SUMMARY_TABLE, summarize(existing, "customer_id"))

    staged = get_latest_records(warehouse.read(ORDER.staging_table), ORDER)
    resolved = with_current_customer(staged, warehouse.read("customer_dim"))
    with Scratch(spark) as scratch:
        orders = scratch.save(
            resolved.select(
                "order_id", "customer_id", cents("order_total_price").alias("amount")
            )
        )
        replaced = scratch.save(semi_join(existing, orders.select("order_id")))
        # Weight each staged order by the number of existing rows it replaces, or by 1 if it is new.
        replaced_counts = replaced.groupBy("order_id").agg(count("*").alias("times"))
        added = orders.join(replaced_counts, "order_id", "left").fillna({"times": 1})
        weighted_rows = union_all([added, replaced.withColumn("times", lit(-1))])
        deltas = Scratch(spark).save(
            summarize(weighted_rows, "customer_id", col("times"))
        )

    affected_keys = deltas.select("customer_id")
    warehouse.append(_LAST_TOUCHED_TABLE, affected_keys)
    stale_keys = warehouse.read(_LAST_TOUCHED_TABLE).distinct()
    before = Scratch(spark).save(
        summarize(semi_join(existing, stale_keys, match_nulls=True), "customer_id")
    )
    after = apply_deltas(before, deltas, "customer_id")
    warehouse.rewrite(
        REVENUE_SUMMARY_TABLE,
        stale_keys,
        lambda df: anti_join(df, stale_keys, match_nulls=True).union(after),
    )
    warehouse.replace(_LAST_TOUCHED_TABLE, affected_keys)

    orders_before = zero_if_null("before.row_count")
    revenue_before = zero_if_null("before.amount_sum")
    previous_totals = before.select("customer_id", struct("*").alias("before"))
    return lookup_join(deltas, previous_totals, "customer_id", match_nulls=True).select(
        "customer_id",
        orders_before.alias("orders_before"),
        (orders_before + col("row_count")).alias("orders_after"),
        from_cents(revenue_before).alias("revenue_before"),
        from_cents(revenue_before + col("amount_sum")).alias("revenue_after"),
    )
