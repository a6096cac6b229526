"""Ingest raw files into staging tables as they are uploaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tillhouse.functions.dates import hour_of
from tillhouse.plans.staging import quarantine_records, save_parsed
from tillhouse.schema import FEEDS, LOAD_TIME, TIMESTAMP, TEXT, LONG, Feed, columns
from tillhouse.session import run_concurrently
from tillhouse.sources import landing
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Batch, Warehouse, open_source, open_target
from tillhouse.streaming.runner import FILES_PER_BATCH, Inputs, run_stream

INGESTED_FILES_TABLE = "ingested_files"
_INGESTED_SCHEMA = columns(
    file_id=LONG,
    feed=TEXT,
    uploaded_at=TIMESTAMP,
    accepted_records=LONG,
    rejected_records=LONG,
)


def stream_landing_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each uploaded file into its staging table exactly once; return file and record counts per feed and hour.

    Spark's state store tracks the file IDs already seen, so redelivered files are skipped.
    """
    warehouse = open_target(spark, None, target)
    warehouse.create(INGESTED_FILES_TABLE, _INGESTED_SCHEMA)
    inputs = Inputs(
        open_source(spark, source),
        ["landing_files"],
        files_per_batch,
        _deduplicate_files,
    )
    run_stream(
        "landing_ingest",
        inputs,
        warehouse,
        [partial(_stage_files, warehouse)],
        poll_seconds,
    )
    record_totals = [
        F.sum(name).alias(name) for name in ("accepted_records", "rejected_records")
    ]
    hourly = warehouse.read(INGESTED_FILES_TABLE).groupBy(
        "feed", hour_of("uploaded_at").alias("upload_hour")
    )
    return hourly.agg(count("*").alias("files"), *record_totals)


def _deduplicate_files(files: DataFrame) -> DataFrame:
    return files.dropDuplicates(["file_id"])


def _stage_files(warehouse: Warehouse, files: DataFrame, batch: Batch) -> None:
    with Scratch(warehouse.spark) as scratch:
        parsed = save_parsed(landing.extract_records(files), scratch)
        is_data_record = ~landing.is_header()
        file_stats = parsed.groupBy("file_id", "feed", "uploaded_at").agg(
            count_if(is_data_record & isnull("reason")).alias("accepted_records"),
            count_if(is_data_record & isnotnull("reason")).alias("rejected_records"),
        )
        records = parsed.filter(is_data_record).withColumnRenamed(
            "uploaded_at", LOAD_TIME
        )
        writes = [
            partial(warehouse.append, INGESTED_FILES_TABLE, file_stats, batch),
            partial(quarantine_records, warehouse, records, batch),
            *[
                partial(
                    warehouse.append,
                    feed.staging_table,
                    _cast_records(records, feed),
                    batch,
                )
                for feed in FEEDS
            ],
        ]
        run_concurrently(warehouse.spark, writes)


def _cast_records(records: DataFrame, feed: Feed) -> DataFrame:
    valid_records = records.filter((col("feed") == feed.name) & isnull("reason"))
    return valid_records.select(
        *landing.typed_columns(feed, landing.string_columns(feed)), LOAD_TIME
    )
