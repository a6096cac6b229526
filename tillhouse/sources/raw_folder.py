"""Read records from a folder of raw CSV files, splitting large files across multiple tasks.

Whether a line starts a record depends on all preceding quotes, so Spark's built-in reader uses a single task per
multi-line file. This module reads each file as chunks of lines and parses each chunk speculatively, assuming a start
both inside and outside a quoted field. A window over the resulting state transitions, one small row per chunk,
resolves the actual start states. All chunks are then split into records in parallel, and the few records that span
a chunk boundary are reassembled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    floor,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.functions.delimited import has_unclosed_quote, split_records
from tillhouse.functions.numbers import zero_if_null
from tillhouse.schema import FEEDS
from tillhouse.sources.files import HadoopFileSystem, literal_path
from tillhouse.sources.scratch import Scratch

LINES_PER_CHUNK = 10_000
# An unclosed quote consumes the rest of its file, so that record is split into pieces of this many chunks.
CHUNKS_PER_PIECE = 32
# Keep row groups small: Spark reads up to a whole row group at once, and each row here is about a megabyte.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Matches a folder or file named after a feed (singular or plural), optionally followed by a number or an extension.
_FEED_PATH_PATTERN = (
    rf"/({'|'.join(feed.name for feed in FEEDS)})s?(?:[/.]|[-_]?[0-9]|$)"
)
# Prefixes that make a chunk's first line parse as the continuation of a quoted or an unquoted field.
_IN_QUOTES, _IN_FIELD = '"', "x"


class UnknownFeedError(Exception):
    """Raised when a raw file matches no feed, since loading the folder would omit its records."""


def read_raw_folder(
    folder: str, scratch: Scratch, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return ``file_id``, ``feed``, ``record_no`` and ``record`` in the same format as ``landing.extract_records``.

    A file belongs to the first feed named in its path relative to the folder, at any depth: ``Order.csv``,
    ``2024/orders_0701.csv`` and ``order/2024-07-01/a.csv`` are all orders. Raises ``UnknownFeedError`` if a file
    matches no feed. As usual in Spark, names that start with a dot or an underscore are ignored.

    ``file_id`` is the ``xxhash64`` of the file's URI. A newline is appended to the last line if it has none.
    A very long record with an unclosed quote is split into consecutive records, each of which opens a quote.
    """
    chunks = scratch.save(
        _with_quote_transitions(_read_chunks(scratch.spark, folder, lines_per_chunk)),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    resolved = chunks.select("file_id", "feed", "chunk", "text").join(
        _resolve_start_states(chunks), ["file_id", "chunk"]
    )
    complete_records = (
        _explode_chunk_records(resolved)
        .filter(~col("is_part"))
        .drop("chunk", "is_part")
    )
    fragments = _explode_chunk_records(
        resolved.filter((col("prefix") != "") | col("goes_beyond"))
    ).filter("is_part")
    reassembled = fragments.groupBy("file_id", "feed", "record_no").agg(
        _concat_in_order("chunk", "record").alias("record")
    )
    return complete_records.unionByName(reassembled)


def _read_chunks(spark: SparkSession, folder: str, lines_per_chunk: int) -> DataFrame:
    text_df = spark.read.text(
        literal_path(folder), lineSep="\n", recursiveFileLookup=True
    )
    fs = HadoopFileSystem(spark, folder)
    depth = fs.system.makeQualified(fs.path(folder)).depth()
    feed_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth},}}?{_FEED_PATH_PATTERN}"
    if unmatched_paths := [
        path
        for path in text_df.inputFiles()
        if not re.search(feed_pattern, path.lower())
    ]:
        raise UnknownFeedError(
            f"{len(unmatched_paths)} files are named after no feed, such as {unmatched_paths[0]}"
        )
    lines = text_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        regexp_extract(lower("_metadata.file_path"), feed_pattern, 1).alias("feed"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line_no"),
        concat("value", lit("\n")).alias("line"),
    )
    chunk_key = struct(
        "file_block_start", expr(f"line_no div {lines_per_chunk}").alias("number")
    ).alias("chunk")
    return (
        lines.filter(col("feed") != "")
        .groupBy("file_id", "feed", chunk_key)
        .agg(_concat_in_order("line_no", "line").alias("text"))
    )


def _with_quote_transitions(chunks: DataFrame) -> DataFrame:
    """Add each chunk's record count (including fragments) and final quote state for each possible start state."""

    def build_transition(records: Column) -> Column:
        ends_in_quotes = coalesce(
            has_unclosed_quote(try_element_at(records, lit(-1))), lit(False)
        )
        return struct(
            size(records).alias("pieces"), ends_in_quotes.alias("ends_in_quotes")
        )

    # Skip start states whose result ``_quote_transition`` can infer without parsing.
    field_prefix = when(left("text", lit(1)).isin('"', "\r", "\n"), _IN_FIELD)
    prefixes = array_compact(
        array(lit(""), field_prefix, when(col("text").contains('"'), _IN_QUOTES))
    )
    last_line = substring_index("text", "\n", -2)
    trailing_backslashes = length(regexp_extract(reverse(last_line), r"\A\n(\\*)", 1))
    return chunks.withColumns(
        {
            "outcomes": map_from_arrays(
                prefixes, transform(transform(prefixes, _split_chunk), build_transition)
            ),
            "ends_escaped": trailing_backslashes % 2 == 1,
        }
    )


def _quote_transition(prefix: Column) -> Column:
    """Look up a chunk's transition for the start state ``prefix``, inferring it if it wasn't computed.

    A chunk without quotes that starts inside a quoted field also ends inside it. A chunk that starts with an unquoted
    field has the same transition whether it starts that field or continues it.
    """
    fully_quoted = struct(lit(1).alias("pieces"), lit(True).alias("ends_in_quotes"))
    return coalesce(
        col("outcomes")[prefix],
        when(prefix == _IN_QUOTES, fully_quoted),
        col("outcomes")[""],
    )


def _resolve_start_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's start state (``prefix``) and first record number.

    ``goes_beyond`` is true if the chunk's last record continues into the next chunk.
    """
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted = _quote_transition(col("unquoted")).ends_in_quotes
    end_if_quoted = _quote_transition(lit(_IN_QUOTES)).ends_in_quotes
    # Each chunk preserves the quote state, toggles it, or resets it to a fixed value. A chunk's start state is
    # therefore the state after the most recent reset, inverted once for every toggle since.
    toggle_parity = (
        count_if(end_if_unquoted & ~end_if_quoted).over(preceding_window) % 2 == 1
    )
    base_state = last(
        when(end_if_unquoted == end_if_quoted, end_if_quoted != col("flipped")),
        ignorenulls=True,
    ).over(preceding_window)
    starts_in_quotes = coalesce(base_state, lit(False)) != col("flipped")
    continuation_offset = (col("prefix") != "").cast("int")
    prior_record_count = zero_if_null(
        F.sum(_quote_transition(col("prefix")).pieces - continuation_offset).over(
            preceding_window
        )
    )
    is_fully_quoted = (
        (col("prefix") == _IN_QUOTES) & (col("last_position") == 0) & end_if_quoted
    )
    cumulative_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_window = (
        Window.partitionBy("file_id")
        .orderBy(desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunks.withColumn(
            "unquoted",
            when(lag("ends_escaped").over(file_window), _IN_FIELD).otherwise(""),
        )
        .withColumn("flipped", toggle_parity)
        .withColumn(
            "prefix", when(starts_in_quotes, _IN_QUOTES).otherwise(col("unquoted"))
        )
        .withColumn("goes_beyond", lead("prefix", default="").over(file_window) != "")
        .withColumn("last_position", _quote_transition(col("prefix")).pieces - 1)
        .withColumn("first_record_no", prior_record_count - continuation_offset)
        .withColumn("never_closes", bool_and(is_fully_quoted).over(remaining_window))
        .withColumn(
            "piece_no",
            floor(count_if("never_closes").over(cumulative_window) / CHUNKS_PER_PIECE),
        )
        .withColumn(
            "opens_piece",
            col("piece_no") > lag("piece_no", default=0).over(file_window),
        )
        .withColumn("first_record_no", col("first_record_no") + col("piece_no"))
        .select(
            "file_id",
            "chunk",
            "prefix",
            "goes_beyond",
            "last_position",
            "first_record_no",
            "opens_piece",
        )
    )


def _explode_chunk_records(chunks: DataFrame) -> DataFrame:
    """Explode resolved chunks into one row per record. ``is_part`` marks fragments of records that span chunks."""
    continues_previous = (col("position") == 0) & (col("prefix") != "")
    continues_in_next = (col("position") == col("last_position")) & col("goes_beyond")
    return chunks.select(
        "*", posexplode(_split_chunk(col("prefix"))).alias("position", "piece")
    ).select(
        "file_id",
        "feed",
        (col("first_record_no") + col("position")).alias("record_no"),
        when(continues_previous & ~col("opens_piece"), substr("piece", lit(2)))
        .otherwise(col("piece"))
        .alias("record"),
        "chunk",
        (continues_previous | continues_in_next).alias("is_part"),
    )


def _split_chunk(prefix: Column) -> Column:
    # Prepend an empty line so that a byte order mark in the middle of a file isn't stripped.
    return split_records(concat(lit("\n"), prefix, col("text")))


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )
