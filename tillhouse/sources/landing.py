"""Split raw CSV files into records and parse the records into their feed's columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillhouse.functions.delimited import (
    has_unclosed_quote,
    split_fields,
    split_records,
)
from tillhouse.functions.numbers import parse_as
from tillhouse.schema import FEEDS, TEXT, Feed

UNCLOSED_QUOTE = "quote never closes"
TOO_MANY_FIELDS = "too many fields"
UNPARSEABLE_NUMBER = "unreadable number"

_RECORDS_PER_CHUNK = 1000


def extract_records(files: DataFrame) -> DataFrame:
    """Explode the files of known feeds into one row per ``record``, keeping all file columns except ``content``.

    The header has ``record_no`` 0 and is null for an empty file. The task that reads a file only finds record
    boundaries. Records are repartitioned before decoding so that a large file doesn't cause a straggler task.
    """
    known_files = files.filter(col("feed").isin([feed.name for feed in FEEDS]))
    records = known_files.select(
        "*",
        posexplode_outer(split_records(col("content"))).alias("record_no", "record"),
    )
    numbered = records.drop("content").withColumn(
        "record_no", coalesce("record_no", lit(0)).cast("long")
    )
    return numbered.repartition("file_id", floor(col("record_no") / _RECORDS_PER_CHUNK))


def is_header() -> Column:
    """Return whether a record is the first in its file."""
    return col("record_no") == 0


def is_malformed() -> Column:
    """Return whether a parsed record has a structural error that prevents mapping it to its feed's columns."""
    return isnotnull("flaw")


def has_missing_fields() -> Column:
    """Return whether a parsed record has fewer fields than its feed has columns."""
    return size("fields") < _column_count()


def parse_records(
    records: DataFrame, feeds: Sequence[Feed] = FEEDS, max_fields: Column | None = None
) -> DataFrame:
    """Add each record's decoded ``fields`` and its rejection ``reason``, which is null if it can be staged.

    ``flaw`` equals ``reason`` for a malformed record and is null if the only error is an unparseable number. A record
    may have up to ``max_fields`` fields, which defaults to its feed's column count.
    """
    max_fields = _column_count(feeds) if max_fields is None else max_fields
    format_error = when(has_unclosed_quote(col("record")), UNCLOSED_QUOTE).when(
        size("fields") > max_fields, TOO_MANY_FIELDS
    )
    number_error = when(
        by_feed(lambda feed: has_unparseable_number(feed, string_columns(feed)), feeds),
        UNPARSEABLE_NUMBER,
    )
    return (
        records.withColumn("fields", split_fields(col("record")))
        .withColumn("flaw", format_error)
        .withColumn("reason", coalesce("flaw", number_error))
    )


def string_columns(feed: Feed) -> dict[str, Column]:
    """Map column names to the string fields of a parsed record. Missing trailing fields are null."""
    return {name: get("fields", position) for position, name in enumerate(feed.columns)}


def typed_columns(feed: Feed, raw_columns: dict[str, Column]) -> list[Column]:
    """Cast the feed's string columns to their declared types."""
    return [
        parse_as(raw_columns[field.name], field.dataType).alias(field.name)
        for field in feed.schema
    ]


def has_unparseable_number(feed: Feed, raw_columns: dict[str, Column]) -> Column:
    """Return whether any numeric column has a non-null value that can't be parsed as its declared type."""
    is_invalid = lit(False)
    for field in feed.schema:
        if field.dataType != TEXT:
            is_invalid |= (
                raw_columns[field.name].isNotNull()
                & parse_as(raw_columns[field.name], field.dataType).isNull()
            )
    return is_invalid


def by_feed(
    value_fn: Callable[[Feed], Column | str | int], feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Build an expression that selects the result of ``value_fn`` for each row's ``feed``."""
    return coalesce(*[when(col("feed") == feed.name, value_fn(feed)) for feed in feeds])


def _column_count(feeds: Sequence[Feed] = FEEDS) -> Column:
    return by_feed(lambda feed: len(feed.columns), feeds)
