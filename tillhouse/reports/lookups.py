"""Lookup tables reduced to one row per join key, so joining them never fans out fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, trim

from tillhouse.functions.missing import finite, is_present
from tillhouse.functions.numbers import zero_if_null, positive_or_null
from tillhouse.operators.joins import union_all
from tillhouse.operators.winners import greatest_per_key
from tillhouse.schema import LOAD_TIME


def get_order_dates(order_fact: DataFrame) -> DataFrame:
    """Return the earliest ``order_date`` for each order that has one."""
    return (
        order_fact.filter(isnotnull("order_date"))
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )


def get_order_statuses(*order_dfs: DataFrame) -> DataFrame:
    """Return each order's latest ``status`` from archived or staged rows, trimmed and lowercased."""
    status = lower(trim("order_status")).alias("status")
    statuses = union_all(df.select("order_id", LOAD_TIME, status) for df in order_dfs)
    valid_statuses = statuses.filter(
        is_present("order_id") & is_present("status") & (col("status") != "")
    )
    return greatest_per_key(valid_statuses, ["order_id"]).drop(LOAD_TIME)


def get_product_categories(product_dim: DataFrame) -> DataFrame:
    """Return the maximum ``product_category`` for each product that has one."""
    categorized = product_dim.filter(is_present("product_category"))
    return categorized.groupBy("product_id").agg(
        F.max("product_category").alias("product_category")
    )


def get_product_prices(product_dim: DataFrame) -> DataFrame:
    """Return the maximum finite ``product_price`` for each product."""
    return product_dim.groupBy("product_id").agg(
        F.max(finite("product_price")).alias("product_price")
    )


def get_stock_on_hand(inventory_fact: DataFrame) -> DataFrame:
    """Return the units ``on_hand`` per stocked product across all locations, ignoring negative quantities."""
    inventory = inventory_fact.filter(isnotnull("product_id"))
    return inventory.groupBy("product_id").agg(
        zero_if_null(F.sum(positive_or_null("inventory_quantity"))).alias("on_hand")
    )
