"""Maintain the small, append-only dimensions for payment methods, shipping methods and statuses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, md5, uuid

from tillhouse.defaults import BATCH_DAY
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.missing import is_present
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.versions import validity_columns
from tillhouse.schema import (
    ORDER,
    ORDER_STATUS,
    PAYMENT_METHOD,
    SHIPPING_METHOD,
    SHIPPING_STATUS,
    VALUE_DIMENSIONS,
    ValueDimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_target


def build_new_dimension_rows(
    stored: DataFrame,
    orders: DataFrame,
    dimension: ValueDimension,
    seen_at: Column,
    random_ids: bool = False,
) -> DataFrame:
    """Build dimension rows for new values in staged orders, each valid from when it was first seen.

    Ids start with a hash of the value, so they are deterministic across warehouses. ``random_ids`` uses a UUID instead.
    """
    value = col(dimension.value_column)
    staged_values = (
        orders.filter(is_present(dimension.staged_column))
        .groupBy(col(dimension.staged_column).alias(dimension.value_column))
        .agg(F.min(seen_at).alias("first_seen"))
    )
    id_prefix = (
        uuid() if random_ids else md5(concat_ws(":", lit(dimension.name), value))
    )
    return staged_values.join(stored, dimension.value_column, "left_anti").select(
        concat_ws(dimension.id_separator, id_prefix, value).alias(dimension.id_column),
        value,
        *validity_columns(col("first_seen")),
    )


def append_values(
    warehouse: Warehouse,
    dimension: ValueDimension,
    orders: DataFrame,
    seen_at: Column,
    batch: Batch | None = None,
) -> None:
    """Append new values from staged orders to the dimension."""
    warehouse.append(
        dimension.table,
        build_new_dimension_rows(
            warehouse.read(dimension.table), orders, dimension, seen_at
        ),
        batch,
    )


def append_all_values(
    warehouse: Warehouse, orders: DataFrame, seen_at: Column, batch: Batch | None = None
) -> None:
    """Append new values from staged orders to all four dimensions, scanning the orders only once."""
    staged_columns = [dimension.staged_column for dimension in VALUE_DIMENSIONS]
    staged_values = orders.groupingSets(
        [[name] for name in staged_columns], *staged_columns
    ).agg(F.min(seen_at).alias("first_seen"))
    with Scratch(warehouse.spark) as scratch:
        append = partial(
            append_values,
            orders=scratch.save(staged_values),
            seen_at=col("first_seen"),
            batch=batch,
        )
        run_concurrently(
            warehouse.spark,
            [partial(append, warehouse, dimension) for dimension in VALUE_DIMENSIONS],
        )


def read_value_dims(warehouse: Warehouse) -> DataFrame:
    """Read all four dimensions as one DataFrame of ``value_id``, ``dim_name`` and ``dim_value``."""
    if not any(
        warehouse.is_published(dimension.table) for dimension in VALUE_DIMENSIONS
    ):
        return warehouse.read("value_dims").select("value_id", "dim_name", "dim_value")
    return union_all(
        warehouse.read(dimension.table).select(
            col(dimension.id_column).alias("value_id"),
            lit(dimension.name).alias("dim_name"),
            col(dimension.value_column).alias("dim_value"),
        )
        for dimension in VALUE_DIMENSIONS
        if warehouse.exists(dimension.table)
    )


def with_value_ids(
    orders: DataFrame, value_dims: DataFrame, dimensions: Sequence[ValueDimension]
) -> DataFrame:
    """Add each dimension's id column to staged orders, leaving it null for unmatched values."""
    for dimension in dimensions:
        dimension_rows = value_dims.filter(col("dim_name") == dimension.name)
        id_lookup = dimension_rows.select("dim_value", "value_id").toDF(
            dimension.staged_column, dimension.id_column
        )
        orders = lookup_join(orders, id_lookup, dimension.staged_column)
    return orders


def with_dimension_values(
    facts: DataFrame, value_dims: DataFrame, dimensions: Sequence[ValueDimension]
) -> DataFrame:
    """Look up the value for each dimension id in the fact rows and add it as a column named after the dimension."""
    for dimension in dimensions:
        value_lookup = value_dims.select("value_id", "dim_value").toDF(
            dimension.id_column, dimension.name
        )
        facts = lookup_join(facts, value_lookup, dimension.id_column)
    return facts


def payment_method_dim_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
    random_ids: bool = False,
) -> DataFrame:
    """Append new payment methods from staged orders to their dimension, with generated ids, and return it."""
    return _append_staged(
        open_target(spark, source, target), PAYMENT_METHOD, batch_day, random_ids
    )


def shipping_method_dim_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
    random_ids: bool = False,
) -> DataFrame:
    """Append new shipping methods from staged orders to their dimension, with generated ids, and return it."""
    return _append_staged(
        open_target(spark, source, target), SHIPPING_METHOD, batch_day, random_ids
    )


def order_status_dim_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
    random_ids: bool = False,
) -> DataFrame:
    """Append new order statuses from staged orders to their dimension, with generated ids, and return it."""
    return _append_staged(
        open_target(spark, source, target), ORDER_STATUS, batch_day, random_ids
    )


def shipping_status_dim_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
    random_ids: bool = False,
) -> DataFrame:
    """Append new shipping statuses from staged orders to their dimension, with generated ids, and return it."""
    return _append_staged(
        open_target(spark, source, target), SHIPPING_STATUS, batch_day, random_ids
    )


def _append_staged(
    warehouse: Warehouse, dimension: ValueDimension, batch_day: date, random_ids: bool
) -> DataFrame:
    warehouse.create(dimension.table, dimension.schema)
    stored = warehouse.read(dimension.table)
    orders = warehouse.read(ORDER.staging_table)
    warehouse.append(
        dimension.table,
        build_new_dimension_rows(
            stored, orders, dimension, timestamp_literal(batch_day), random_ids
        ),
    )
    return warehouse.read(dimension.table)
