"""Read and write cleaned files: pipe-delimited CSV with a header, one record per line and every field quoted.

Values never contain line feeds, so Spark and other loaders can split the files at any line boundary.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.schema import TEXT, Feed, columns
from tillhouse.sources.files import HadoopFileSystem, literal_path
from tillhouse.sources.warehouse import Batch, Warehouse

# Set lineSep explicitly so a carriage return inside a value isn't treated as a line terminator.
_CSV_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_cleaned(
    warehouse: Warehouse, feed: Feed, df: DataFrame, batch: Batch | None = None
) -> None:
    """Publish ``df`` as the feed's cleaned files. It must have the staging table's columns, all as strings."""
    warehouse.publish_files(
        _cleaned_table_name(feed),
        df.write.options(**_CSV_OPTIONS, quoteAll=True).csv,
        batch,
    )


def write_cleaned_at(path: str, df: DataFrame) -> None:
    """Write ``df`` as cleaned files to a temporary directory, then move it to ``path`` once complete.

    As with tables, replaced files are retained. They are moved to the sibling ``_cleaned`` directory.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    temp_path = f"{path.rpartition('/')[0]}/_cleaned/{uuid.uuid4()}"
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(temp_path)
    if fs.exists(path):
        fs.move(path, f"{temp_path}-replaced")
    fs.move(temp_path, path)


def read_cleaned(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the feed's cleaned files as string columns. A malformed record fails the job."""
    return read_cleaned_at(
        warehouse.spark, warehouse.paths(_cleaned_table_name(feed)), feed
    )


def read_cleaned_at(spark: SparkSession, paths: Iterable[str], feed: Feed) -> DataFrame:
    """Read cleaned files from the given directories. See ``read_cleaned``."""
    schema = columns(**dict.fromkeys(feed.staging_schema.names, TEXT))
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST")
        .csv(list(map(literal_path, paths)))
    )


def read_cleaned_lines(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the feed's cleaned files as unparsed (``feed``, ``line``) rows, excluding headers."""
    header = "|".join(f'"{name}"' for name in feed.staging_schema.names)
    lines = warehouse.spark.read.text(
        _cleaned_paths(warehouse, feed), lineSep=_CSV_OPTIONS["lineSep"]
    ).toDF("line")
    return lines.filter(col("line") != header).select(
        lit(feed.name).alias("feed"), "line"
    )


def _cleaned_table_name(feed: Feed) -> str:
    return f"cleaned_{feed.name}"


def _cleaned_paths(warehouse: Warehouse, feed: Feed) -> list[str]:
    return [literal_path(path) for path in warehouse.paths(_cleaned_table_name(feed))]
