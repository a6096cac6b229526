"""Stage feeds using their schema files, and write the cleaned files to fixed paths for downstream loaders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    reverse,
    struct,
    when,
)

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.delimited import split_fields
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.staging import (
    select_cleaned_fields,
    quarantine_records,
    read_records_with_headers,
    save_parsed,
    cast_to_staging_schema,
)
from tillhouse.schema import FEEDS, LOAD_TIME, Feed
from tillhouse.session import run_concurrently
from tillhouse.sources import landing
from tillhouse.sources.cleaned import read_cleaned_at, write_cleaned_at
from tillhouse.sources.schema_files import load_feed_schema
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_target

# The directory, relative to the warehouse root, where downstream loaders expect each feed's cleaned files.
CLEANED_PATHS = {
    "customer": "processed_Customer.csv",
    "inventory": "processed_Inventory.csv",
    "order": "processed_order.csv",
    "order_item": "processed_order_item.csv",
    "product": "processed_product.csv",
}


def ingest_feeds_by_schema_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    raw_folder: str | None = None,
    schema_folder: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clean and stage all feeds using the columns declared in their schema files, and profile each staged column.

    Optional columns are read from a raw file only if its header ends with them, and are null otherwise. Malformed
    records and records with an unparseable number are quarantined. If any schema file is invalid, nothing is written.
    """
    feeds = [load_feed_schema(spark, feed, schema_folder) for feed in FEEDS]
    warehouse = open_target(spark, source, target)
    with Scratch(spark) as scratch:
        records_df = scratch.save(
            read_records_with_headers(warehouse, raw_folder, scratch)
        )
        field_counts_df = records_df.filter(landing.is_header()).select(
            "file_id", _max_field_count(feeds).alias("width")
        )
        data_rows_df = lookup_join(
            records_df.filter(~landing.is_header()), field_counts_df, "file_id"
        )
        parsed = save_parsed(data_rows_df, scratch, feeds, col("width")).withColumn(
            LOAD_TIME, timestamp_literal(run_time)
        )
        steps = [partial(_stage_feed, warehouse, feed, parsed) for feed in feeds]
        run_concurrently(
            spark, [*steps, partial(quarantine_records, warehouse, parsed)]
        )
        rejected_counts = dict(parsed.groupBy("feed").agg(count("reason")).collect())
    return union_all(
        _profile_feed(
            warehouse.read(feed.staging_table), feed, rejected_counts.get(feed.name, 0)
        )
        for feed in feeds
    )


def _max_field_count(feeds: Sequence[Feed]) -> Column:
    """Return the maximum number of fields allowed per record, based on the file's header."""
    reversed_header = reverse(split_fields(col("record")))

    def get_field_count(feed: Feed) -> Column:
        required_count = len(feed.columns) - len(feed.optional)
        optional_counts_desc = range(len(feed.optional), 0, -1)
        suffix_matches = {
            n: F.slice(reversed_header, 1, n) == lit(list(feed.optional[n - 1 :: -1]))
            for n in optional_counts_desc
        }
        return required_count + coalesce(
            *[when(is_match, n) for n, is_match in suffix_matches.items()], lit(0)
        )

    return landing.by_feed(get_field_count, feeds)


def _stage_feed(warehouse: Warehouse, feed: Feed, parsed: DataFrame) -> None:
    path = f"{warehouse.root}/{CLEANED_PATHS[feed.name]}"
    write_cleaned_at(path, select_cleaned_fields(feed, parsed))
    warehouse.replace(
        feed.staging_table,
        cast_to_staging_schema(feed, read_cleaned_at(warehouse.spark, [path], feed)),
    )


def _profile_feed(staged_df: DataFrame, feed: Feed, rejected_count: int) -> DataFrame:
    column_profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            lit(rejected_count).cast("long").alias("rejected_records"),
            count(field.name).alias("filled_count"),
            count_distinct(field.name).alias("distinct_count"),
        )
        for position, field in enumerate(feed.schema, start=1)
    ]
    return staged_df.agg(array(*column_profiles).alias("columns")).select(
        lit(feed.name).alias("feed"),
        inline("columns"),
        lit(CLEANED_PATHS[feed.name]).alias("cleaned_path"),
    )
