"""Track each order's status. The order fact has no status column, so it can't distinguish sales from cancellations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillhouse.functions.dates import start_of_day
from tillhouse.operators.upsert import upsert
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records
from tillhouse.plans.tables import create_missing_tables
from tillhouse.plans.values import append_values, read_value_dims, with_value_ids
from tillhouse.schema import LOAD_TIME, TIMESTAMP, ORDER, ORDER_STATUS, TEXT, columns
from tillhouse.sources.warehouse import open_target

ORDER_STATUS_FACT_TABLE = "order_status_fact"
_SCHEMA = columns(
    order_id=TEXT, order_status_id=TEXT, order_status=TEXT, loaded_at=TIMESTAMP
)


def order_status_fact_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each order's latest staged status into the order status fact table and return it.

    New statuses are added to their dimension first. Rows with no status or from an older load don't update the fact.
    """
    warehouse = open_target(spark, source, target)
    create_missing_tables(warehouse, [ORDER_STATUS.table])
    warehouse.create(ORDER_STATUS_FACT_TABLE, _SCHEMA)
    orders = get_valid_records(warehouse.read(ORDER.staging_table), ORDER).filter(
        isnotnull("order_status")
    )
    append_values(warehouse, ORDER_STATUS, orders, start_of_day(LOAD_TIME))
    latest = greatest_per_key(
        orders.select("order_id", col(LOAD_TIME).alias("loaded_at"), "order_status"),
        ORDER.key,
    )
    changes = with_value_ids(latest, read_value_dims(warehouse), [ORDER_STATUS])
    merge_fn = partial(upsert, key=ORDER.key, newer_by=["loaded_at", "order_status"])
    warehouse.merge(ORDER_STATUS_FACT_TABLE, changes, ORDER.key, merge_fn)
    return warehouse.read(ORDER_STATUS_FACT_TABLE)
