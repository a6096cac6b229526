"""Convert raw files to cleaned files and load them into typed staging tables.

Every job here reads raw files from ``raw_folder`` if given, otherwise from the ``landing_files`` table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, to_json, when, xxhash64

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import union_all
from tillhouse.plans.staged import append_to_side_table
from tillhouse.schema import (
    CUSTOMER,
    FEEDS,
    INVENTORY,
    LOAD_TIME,
    TIMESTAMP,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    Feed,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import landing
from tillhouse.sources.cleaned import read_cleaned, read_cleaned_lines, write_cleaned
from tillhouse.sources.raw_folder import read_raw_folder
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_target

REJECTED_RECORDS_TABLE = "rejected_records"
BATCH_INPUTS_TABLE = "batch_inputs"


class BatchReusedError(Exception):
    """Raised when an earlier batch's name is reused with different raw files."""


def read_records_with_headers(
    warehouse: Warehouse, raw_folder: str | None, scratch: Scratch
) -> DataFrame:
    """Read all records from the raw files, including headers."""
    if raw_folder:
        return read_raw_folder(raw_folder, scratch)
    return landing.extract_records(warehouse.read("landing_files").drop("uploaded_at"))


def read_raw_records(
    warehouse: Warehouse, raw_folder: str | None, scratch: Scratch
) -> DataFrame:
    """Read the records from the raw files, excluding headers."""
    return read_records_with_headers(warehouse, raw_folder, scratch).filter(
        ~landing.is_header()
    )


def save_parsed(
    records: DataFrame,
    scratch: Scratch,
    feeds: Sequence[Feed] = FEEDS,
    width: Column | None = None,
) -> DataFrame:
    """Parse and materialize the records once for all downstream writes. Only rejected records keep their raw text."""
    parsed = landing.parse_records(records, feeds, width).withColumn(
        "record", when(isnotnull("reason"), col("record"))
    )
    return scratch.save(parsed, partition_by="feed")


def quarantine_records(
    warehouse: Warehouse, parsed: DataFrame, batch: Batch | None = None
) -> None:
    """Quarantine the records that can't be staged, with their source location and rejection reason."""
    rejected = parsed.filter(isnotnull("reason")).select(
        "file_id", "feed", "record_no", "record", "reason", LOAD_TIME
    )
    append_to_side_table(warehouse, REJECTED_RECORDS_TABLE, rejected, batch)


def select_cleaned_fields(feed: Feed, parsed: DataFrame) -> DataFrame:
    """Select the feed's well-formed records as string columns in the cleaned file layout."""
    return parsed.filter((col("feed") == feed.name) & ~landing.is_malformed()).select(
        *[column.alias(name) for name, column in landing.string_columns(feed).items()],
        col(LOAD_TIME).cast("string"),
    )


def cast_to_staging_schema(feed: Feed, cleaned: DataFrame) -> DataFrame:
    """Cast cleaned rows to the staging schema, dropping rows with unparseable numbers."""
    string_columns = {name: col(name) for name in feed.columns}
    parseable = cleaned.filter(~landing.has_unparseable_number(feed, string_columns))
    return parseable.select(
        *landing.typed_columns(feed, string_columns), col(LOAD_TIME).cast(TIMESTAMP)
    )


def clean_feed(
    warehouse: Warehouse, feed: Feed, parsed: DataFrame, batch: Batch | None = None
) -> None:
    """Overwrite the feed's cleaned files with its well-formed records."""
    write_cleaned(warehouse, feed, select_cleaned_fields(feed, parsed), batch)


def stage_feed(
    warehouse: Warehouse, feed: Feed, parsed: DataFrame, batch: Batch | None = None
) -> None:
    """Write the feed's cleaned files, then overwrite its staging table with their parseable rows."""
    clean_feed(warehouse, feed, parsed, batch)
    warehouse.replace(
        feed.staging_table,
        cast_to_staging_schema(feed, read_cleaned(warehouse, feed)),
        batch,
    )


def stage_files(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    raw_folder: str | None,
    run_time: datetime,
    batch: Batch | None = None,
) -> None:
    """Clean and stage the feeds' raw files, and quarantine the records that can't be staged.

    Tables skip already committed batches, so resubmitting a batch with different records raises ``BatchReusedError``.
    """
    with _parse_raw_files(warehouse, feeds, raw_folder, run_time) as parsed:
        if batch is not None:
            _register_batch_inputs(warehouse, batch, parsed)
        steps = [partial(stage_feed, warehouse, feed, parsed, batch) for feed in feeds]
        run_concurrently(
            warehouse.spark,
            [*steps, partial(quarantine_records, warehouse, parsed, batch)],
        )


def _register_batch_inputs(
    warehouse: Warehouse, batch: Batch, parsed: DataFrame
) -> None:
    """Log the batch's record count and checksum, or on a retry, validate them against the first attempt."""
    checksum = F.sum(xxhash64("feed", to_json("fields")).cast("decimal(20,0)")).alias(
        "checksum"
    )
    summary = parsed.agg(
        lit(batch.name).alias("batch"), count("*").alias("records"), checksum
    )
    if not warehouse.took(BATCH_INPUTS_TABLE, batch):
        warehouse.append(BATCH_INPUTS_TABLE, summary, batch)
    elif not summary.subtract(warehouse.read(BATCH_INPUTS_TABLE)).isEmpty():
        raise BatchReusedError(
            f"the {batch.name} had other files; submit these under a new run time"
        )


@contextmanager
def _parse_raw_files(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    raw_folder: str | None,
    run_time: datetime,
) -> Iterator[DataFrame]:
    with Scratch(warehouse.spark) as scratch:
        records = read_raw_records(warehouse, raw_folder, scratch).filter(
            col("feed").isin([feed.name for feed in feeds])
        )
        yield save_parsed(records, scratch).withColumn(
            LOAD_TIME, timestamp_literal(run_time)
        )


def clean_raw_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Convert raw files to fully quoted, pipe-delimited files stamped with the run time, and return their lines.

    Values such as ``007`` and ``1.50`` keep their original formatting. Malformed records are quarantined.
    """
    warehouse = open_target(spark, source, target)
    with _parse_raw_files(warehouse, FEEDS, raw_folder, run_time) as parsed:
        steps = [partial(clean_feed, warehouse, feed, parsed) for feed in FEEDS]
        run_concurrently(
            spark,
            [
                *steps,
                partial(
                    quarantine_records, warehouse, parsed.filter(landing.is_malformed())
                ),
            ],
        )
    return union_all(read_cleaned_lines(warehouse, feed) for feed in FEEDS)


def load_staging(
    warehouse: Warehouse,
    feed: Feed,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite a feed's staging table from its raw files and return the table."""
    stage_files(warehouse, [feed], raw_folder, run_time)
    return warehouse.read(feed.staging_table)


def load_staging_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the order staging table from the raw order files. Dates remain strings."""
    return load_staging(open_target(spark, source, target), ORDER, raw_folder, run_time)


def load_staging_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the customer staging table from the raw customer files. Ids and phone numbers remain strings."""
    return load_staging(
        open_target(spark, source, target), CUSTOMER, raw_folder, run_time
    )


def load_staging_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the order item staging table from the raw order item files."""
    return load_staging(
        open_target(spark, source, target), ORDER_ITEM, raw_folder, run_time
    )


def load_staging_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the product staging table from the raw product files."""
    return load_staging(
        open_target(spark, source, target), PRODUCT, raw_folder, run_time
    )


def load_staging_inventory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the inventory staging table from the raw inventory files."""
    return load_staging(
        open_target(spark, source, target), INVENTORY, raw_folder, run_time
    )
