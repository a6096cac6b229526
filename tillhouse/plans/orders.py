"""Parse dates and resolve dimension keys for staged orders, then upsert them into the order fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    greatest,
    inline,
    isnull,
    length,
    lit,
    ltrim,
    struct,
    when,
)

from tillhouse.functions.dates import to_calendar_date, parse_feed_date
from tillhouse.functions.numbers import (
    add_column_to_digit_string,
    zero_if_null,
    add_to_digit_string,
    sum_if,
)
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.running import with_row_number
from tillhouse.operators.upsert import changed_at, find_inserts, update
from tillhouse.operators.versions import is_current
from tillhouse.plans.staged import (
    quarantine,
    append_to_side_table,
    get_latest_records,
    normalize_nulls,
)
from tillhouse.plans.tables import create_missing_tables
from tillhouse.plans.values import read_value_dims, with_value_ids
from tillhouse.schema import (
    LOAD_TIME,
    ORDER,
    ORDER_DATES,
    ORDER_FACT_DIMENSIONS,
    ORDER_STATUS,
    STRICT_ORDER_DATES,
    ValueDimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_source, open_target

UNRESOLVED_CUSTOMERS_TABLE = "unresolved_order_customers"
_PASSTHROUGH_COLUMNS = ("order_customer_id", LOAD_TIME)


def cast_order_columns(strict_dates: bool = False) -> list[Column]:
    """Return the price and four parsed dates of a staged order, aliased to the fact table's column names.

    Unparseable dates become null. With ``strict_dates``, an unparseable payment or shipping date fails the job.
    """
    dates = [
        parse_feed_date(
            staged_column, strict_dates and staged_column in STRICT_ORDER_DATES
        ).alias(fact_column)
        for fact_column, staged_column in ORDER_DATES.items()
    ]
    return [col("order_total_price").alias("total_price"), *dates]


def with_current_customer(orders: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Add ``customer_id`` to staged orders, leaving it null if the customer has no current version."""
    current = customer_dim.filter(is_current()).select("customer_id").distinct()
    return lookup_join(
        orders,
        current.withColumn("order_customer_id", col("customer_id")),
        "order_customer_id",
    )


def build_fact_updates(
    orders: DataFrame, value_dims: DataFrame, strict_dates: bool = False
) -> DataFrame:
    """Build order fact updates, plus passthrough columns, from staged orders that already have ``customer_id``."""
    return with_value_ids(orders, value_dims, ORDER_FACT_DIMENSIONS).select(
        "order_id",
        "customer_id",
        *cast_order_columns(strict_dates),
        *_id_columns(ORDER_FACT_DIMENSIONS),
        *_PASSTHROUGH_COLUMNS,
    )


def merge_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    batch: Batch | None = None,
    strict_dates: bool = False,
    last_id: str | None = None,
) -> str | None:
    """Resolve staged orders (one row per order) against the current dimensions, then call ``upsert_orders``."""
    with_customer = with_current_customer(orders, warehouse.read("customer_dim"))
    return upsert_orders(
        warehouse,
        build_fact_updates(with_customer, read_value_dims(warehouse), strict_dates),
        batch,
        last_id,
    )


def upsert_orders(
    warehouse: Warehouse,
    resolved: DataFrame,
    batch: Batch | None = None,
    last_id: str | None = None,
) -> str | None:
    """Update existing orders and insert new ones, assigning sequential ids after the current maximum.

    Returns the new maximum id, if it had to be computed. Pass it as ``last_id`` to skip that lookup in the next batch.
    Orders with an unknown customer are recorded in ``UNRESOLVED_CUSTOMERS_TABLE`` for a later backfill.
    """
    with Scratch(warehouse.spark) as scratch:

        def merge_fn(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            unresolved = incoming.filter(isnull("customer_id")).select(
                "order_id", *_PASSTHROUGH_COLUMNS
            )
            append_to_side_table(
                warehouse, UNRESOLVED_CUSTOMERS_TABLE, unresolved, batch
            )
            return changed_at(
                stored,
                incoming.select(*ORDER.key),
                partial(apply_changes, incoming.drop(*_PASSTHROUGH_COLUMNS)),
                scratch,
            )

        def apply_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
            nonlocal last_id
            max_id = last_id or _get_max_id(warehouse.read(ORDER.stored_table))
            inserts = with_row_number(
                find_inserts(stored, changes, ORDER.key), "order_fact_id", scratch
            )
            last_id = add_to_digit_string(max_id, inserts.count())
            inserts = inserts.withColumn(
                "order_fact_id",
                add_column_to_digit_string(max_id, col("order_fact_id")),
            )
            return union_all([update(stored, changes, ORDER.key), inserts])

        warehouse.merge(ORDER.stored_table, resolved, ORDER.key, merge_fn, batch)
    return last_id


def count_changes_by_day(order_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the rows that merging ``orders`` (one row per order) inserts, updates and moves, per affected order day."""
    stored = order_fact.select(
        "order_id", to_calendar_date("order_date").alias("old_day")
    )
    new_day = to_calendar_date(parse_feed_date("order_date"))
    staged = orders.select(
        "order_id", new_day.alias("new_day"), lit(True).alias("staged")
    )
    transitions = (
        lookup_join(stored, staged, "order_id")
        .groupBy("old_day", "new_day", "staged")
        .count()
    )
    is_same_day = col("old_day").eqNullSafe(col("new_day"))

    def build_entry(day_column: str, metric: str, condition: Column) -> Column:
        return when(
            condition,
            struct(
                col(day_column).alias("order_day"), lit(metric).alias("figure"), "count"
            ),
        )

    entries = array(
        build_entry("old_day", "rows_before", lit(True)),
        build_entry("old_day", "rows_updated", col("staged") & is_same_day),
        build_entry("new_day", "rows_moved_in", col("staged") & ~is_same_day),
        build_entry("old_day", "rows_moved_out", col("staged") & ~is_same_day),
    )
    insert_counts = (
        find_inserts(stored, staged, ORDER.key)
        .groupBy(col("new_day").alias("order_day"))
        .count()
    )
    metric_counts = union_all(
        [
            transitions.select(inline(array_compact(entries))),
            insert_counts.withColumn("figure", lit("rows_inserted")),
        ]
    )
    metrics = [
        "rows_before",
        "rows_inserted",
        "rows_updated",
        "rows_moved_in",
        "rows_moved_out",
    ]
    daily_counts = metric_counts.groupBy("order_day").agg(
        *[sum_if(col("figure") == name, "count").alias(name) for name in metrics]
    )
    rows_after = (
        col("rows_before")
        + col("rows_inserted")
        + col("rows_moved_in")
        - col("rows_moved_out")
    )
    return daily_counts.filter(greatest(*metrics[1:]) > 0).withColumn(
        "rows_after", rows_after
    )


def resolve_staged_orders(spark: SparkSession, source: str) -> DataFrame:
    """Parse dates and resolve all five dimension keys for every staged order row, without join fan-out.

    Unresolved values are null. ``customer_versions`` is the number of rows that a plain join to the customer dimension
    would have produced for the order.
    """
    warehouse = open_source(spark, source)
    customers = (
        warehouse.read("customer_dim")
        .groupBy(col("customer_id").alias("order_customer_id"))
        .agg(
            count("*").alias("customer_versions"),
            bool_or(is_current()).alias("is_current"),
        )
    )
    orders = lookup_join(
        normalize_nulls(warehouse.read(ORDER.staging_table)),
        customers,
        "order_customer_id",
    )
    dimensions = [*ORDER_FACT_DIMENSIONS, ORDER_STATUS]
    return with_value_ids(orders, read_value_dims(warehouse), dimensions).select(
        "order_id",
        LOAD_TIME,
        when(col("is_current"), col("order_customer_id")).alias("customer_id"),
        zero_if_null("customer_versions").alias("customer_versions"),
        *cast_order_columns(),
        *_id_columns(dimensions),
    )


def order_fact_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Upsert staged orders into the order fact table and return it.

    Existing rows keep their ``order_fact_id``, addresses and payment status. New orders get gapless sequential ids
    starting after the current maximum.
    """
    warehouse = open_target(spark, source, target)
    create_missing_tables(warehouse)
    _merge_staged(warehouse, strict_dates)
    return warehouse.read(ORDER.stored_table)


def order_fact_partition_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staged orders into the order fact table and return change counts for each affected day.

    An order whose date changes moves from one day to another. Undated orders are grouped under a null day.
    """
    warehouse = open_target(spark, source, target)
    create_missing_tables(warehouse)
    warehouse.adopt(ORDER.stored_table)
    fact_before_merge = warehouse.read(ORDER.stored_table)
    _merge_staged(warehouse)
    return count_changes_by_day(
        fact_before_merge,
        get_latest_records(warehouse.read(ORDER.staging_table), ORDER),
    )


def _merge_staged(warehouse: Warehouse, strict_dates: bool = False) -> None:
    staged = warehouse.read(ORDER.staging_table)
    merge = partial(
        merge_orders,
        warehouse,
        get_latest_records(staged, ORDER),
        strict_dates=strict_dates,
    )
    run_concurrently(
        warehouse.spark, [merge, partial(quarantine, warehouse, ORDER, staged)]
    )


def _get_max_id(order_fact: DataFrame) -> str:
    """Return the numeric maximum of the all-digit ids (of any length) without leading zeros, or "0" if none exist."""
    numeric_id_rows = order_fact.filter(col("order_fact_id").rlike(r"\A[0-9]+\z"))
    digits = ltrim("order_fact_id", lit("0"))
    return (
        numeric_id_rows.agg(
            F.max(struct(length(digits), digits.alias("digits")))["digits"]
        ).first()[0]
        or "0"
    )


def _id_columns(dimensions: Sequence[ValueDimension]) -> list[str]:
    return [dimension.id_column for dimension in dimensions]
