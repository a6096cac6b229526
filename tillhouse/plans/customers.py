"""Merge staged customers into the SCD2 customer dimension."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when

from tillhouse.defaults import BATCH_DAY
from tillhouse.functions.dates import start_of_day, timestamp_literal
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.series import replicate_rows
from tillhouse.operators.upsert import changed_at
from tillhouse.operators.versions import (
    add_versions,
    is_current,
    validity_columns,
    build_scd2_versions,
)
from tillhouse.operators.winners import greatest_per_key
from tillhouse.plans.staged import get_valid_records, quarantine, get_latest_records
from tillhouse.plans.tables import create_missing_tables
from tillhouse.schema import CUSTOMER, LOAD_TIME
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_target


def get_current_names(customer_dim: DataFrame) -> DataFrame:
    """Return one ``customer_name`` per customer with a current version, preferring the latest ``start_date``."""
    current_df = customer_dim.filter(is_current()).select(
        "customer_id", "start_date", "customer_name"
    )
    return greatest_per_key(current_df, CUSTOMER.key).drop("start_date")


def build_batch_versions(staged_df: DataFrame, batch_day: date) -> DataFrame:
    """Build one new version per staged customer, effective from ``batch_day``."""
    versions = get_latest_records(staged_df, CUSTOMER).select(
        *CUSTOMER.columns, *validity_columns(timestamp_literal(batch_day))
    )
    return versions.withColumn("is_first", lit(True))


def build_daily_versions(staged_df: DataFrame) -> DataFrame:
    """Build one new version for each load day on which a staged customer first appears or changes."""
    valid_df = get_valid_records(staged_df, CUSTOMER).withColumn(
        "load_day", start_of_day(LOAD_TIME)
    )
    daily_df = greatest_per_key(
        valid_df, [*CUSTOMER.key, "load_day"], first_by=[LOAD_TIME]
    )
    return build_scd2_versions(daily_df, CUSTOMER.key, "load_day", CUSTOMER.attributes)


def write_versions(
    warehouse: Warehouse, versions: DataFrame, batch: Batch | None = None
) -> None:
    """Close superseded versions and insert new ones into ``customer_dim`` in a single commit."""
    with Scratch(warehouse.spark) as scratch:

        def merge_versions(
            stored_df: DataFrame, new_versions_df: DataFrame
        ) -> DataFrame:
            transform = partial(
                add_versions,
                versions=new_versions_df,
                key=CUSTOMER.key,
                attributes=CUSTOMER.attributes,
            )
            return changed_at(
                stored_df, new_versions_df.select(*CUSTOMER.key), transform, scratch
            )

        warehouse.merge(
            CUSTOMER.stored_table, versions, CUSTOMER.key, merge_versions, batch
        )


def apply_legacy_versioning(
    dimension_df: DataFrame, staged_df: DataFrame, batch_day: date
) -> DataFrame:
    """Return the dimension updated under the legacy policy, which has no change detection.

    Every current row of a staged customer is overwritten and closed, then one new current row is inserted per closed
    row. This doubles a customer's row count with each load, so the copies are generated in parallel.
    """
    latest_df = greatest_per_key(
        staged_df.filter(isnotnull("customer_id")), CUSTOMER.key, first_by=[LOAD_TIME]
    )
    closed_version = struct(
        *CUSTOMER.attributes,
        timestamp_literal(batch_day).alias("end_date"),
        lit(False).alias("current_flag"),
    )
    joined_df = lookup_join(
        dimension_df,
        latest_df.select("customer_id", closed_version.alias("closed")),
        "customer_id",
    )
    should_close = is_current() & isnotnull("closed")
    update_cols = [*CUSTOMER.attributes, "end_date", "current_flag"]
    updated_df = joined_df.withColumns(
        {c: when(should_close, col("closed")[c]).otherwise(col(c)) for c in update_cols}
    )

    is_closed_after_load = is_current() | ~col("current_flag")
    closed_counts_df = dimension_df.groupBy("customer_id").agg(
        count_if(is_closed_after_load).alias("copies")
    )
    replicated_df = replicate_rows(
        lookup_join(latest_df, closed_counts_df, "customer_id").fillna({"copies": 1}),
        "copies",
        "copy_no",
    )
    inserts_df = union_all([replicated_df, staged_df.filter(isnull("customer_id"))])
    return union_all(
        [
            updated_df.drop("closed"),
            inserts_df.select(
                *CUSTOMER.columns, *validity_columns(timestamp_literal(batch_day))
            ),
        ]
    )


def customer_dim_scd2(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
) -> DataFrame:
    """Apply the staged customers as one SCD2 batch: close changed versions, insert new ones and preserve history.

    Customers that are unchanged or absent from the batch keep their rows, so the job is idempotent. Returns the full
    dimension.
    """
    warehouse = open_target(spark, source, target)
    staged_df = warehouse.read(CUSTOMER.staging_table)
    return _apply_versions(
        warehouse, staged_df, build_batch_versions(staged_df, batch_day)
    )


def customer_dim_history_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay staged customer loads in a single pass as if applied day by day, keeping all intermediate versions.

    Versions start and end at midnight on the load day. A change that is later reverted produces two new versions.

    After an earlier replay, the dimension already holds the history up to each customer's latest version. Only days on
    or after that version's start date are reapplied, so the job is idempotent.
    """
    warehouse = open_target(spark, source, target)
    staged_df = pending_df = warehouse.read(CUSTOMER.staging_table)
    batch = warehouse.next_batch(CUSTOMER.stored_table, "history replay")
    if batch.number > 0:
        watermarks_df = (
            warehouse.read(CUSTOMER.stored_table)
            .groupBy("customer_id")
            .agg(F.max("start_date").alias("since"))
        )
        is_pending = isnull("since") | (start_of_day(LOAD_TIME) >= col("since"))
        pending_df = (
            lookup_join(staged_df, watermarks_df, "customer_id")
            .filter(is_pending)
            .drop("since")
        )
    return _apply_versions(
        warehouse, staged_df, build_daily_versions(pending_df), batch
    )


def customer_dim_version_every_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_day: date = BATCH_DAY,
) -> DataFrame:
    """Apply the staged customers under the legacy policy, to compare results during migration. Not idempotent."""
    warehouse = open_target(spark, source, target)
    create_missing_tables(warehouse, [CUSTOMER.stored_table])
    dimension_df = warehouse.read(CUSTOMER.stored_table)
    staged_df = warehouse.read(CUSTOMER.staging_table)
    warehouse.replace(
        CUSTOMER.stored_table,
        apply_legacy_versioning(dimension_df, staged_df, batch_day),
    )
    return warehouse.read(CUSTOMER.stored_table)


def _apply_versions(
    warehouse: Warehouse,
    staged_df: DataFrame,
    versions: DataFrame,
    batch: Batch | None = None,
) -> DataFrame:
    create_missing_tables(warehouse, [CUSTOMER.stored_table])
    steps = [
        partial(write_versions, warehouse, versions, batch),
        partial(quarantine, warehouse, CUSTOMER, staged_df),
    ]
    run_concurrently(warehouse.spark, steps)
    return warehouse.read(CUSTOMER.stored_table)
