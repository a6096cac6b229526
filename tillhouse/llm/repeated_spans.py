"""Remove passages that also occur in an earlier document, using a partitioned suffix array.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of its substrings of a
fixed shorter length, so identical windows always share an anchor and adjacent windows usually do. A *piece* is a run
of consecutive windows with the same anchor.

1. Count anchors across the corpus. Only regions whose anchors also occur in another document can be duplicates.
2. Shuffle the pieces of those regions by anchor, which co-locates identical windows in a bucket of bounded size.
3. In each bucket, build a suffix array of the pieces with deep-shallow sorting and find the earliest document that
   contains each window. Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.
4. Merge each document's repeated windows into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches
from tillhouse.llm.buckets import (
    PACKED_SCHEMA,
    BucketSpec,
    bucket_count,
    map_buckets,
    pack_records,
)
from tillhouse.llm.documents import (
    CorpusScratch,
    unique_column_name,
    join_to_documents,
    checkpoint_result,
    text_hash,
    select_texts,
    text_or_empty,
    with_row_keys,
)
from tillhouse.llm.shared_keys import find_shared_keys
from tillhouse.llm.suffix_sort import (
    eight_byte_keys,
    shares_prefix_with_previous,
    suffix_array,
)

MIN_LENGTH = 50

# Number of windows hashed at a time, chosen to keep the arrays in the CPU cache.
_SLAB_SIZE = 1 << 15
# Maximum windows per region, and also the chunk size in bytes when splitting regions into pieces.
_REGION_WINDOWS = 1 << 18
# Estimated bucket bytes per region byte: pieces overlap, and sorting allocates per-window arrays.
_PIECE_GROWTH = 12

# ``source`` holds the status of a run of windows: unresolved (``_OPEN``), found in an earlier document
# (``_REPEATED``), or, if non-negative, the offset of identical windows in the same document.
_OPEN, _REPEATED = -1, -2
_WINDOWS_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "start": pa.int32(),
        "count": pa.int32(),
        "source": pa.int32(),
    }
)
_PIECE_SCHEMA = pa.schema(
    [
        *_WINDOWS_SCHEMA,
        ("doc_id", pa.int64()),
        ("anchor", pa.uint64()),
        ("bytes", pa.binary()),
    ]
)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte of UTF-8 text is removed if it is part of a ``min_length``-byte substring that also occurs in a document
    with a smaller id. Spans (``start``, ``end``) are the maximal runs of such bytes, zero-based and end-exclusive.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and each gets a
    result. Rows with a null id are excluded from matching and left intact. Other columns are ignored.
    """
    joined_df = join_to_documents(
        select_texts(docs), find_repeated_spans(docs, min_length), "left", "found"
    )
    spans = col("found.spans")
    remaining_text = _apply_to_text_bytes(lambda data: _remove_spans(data, spans))
    return joined_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce(spans, array()).alias("spans"),
        when(spans.isNull(), col("text"))
        .otherwise(remaining_text)
        .cast("binary")
        .alias("kept"),
    )


def strip_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans reported by ``remove_repeats`` from ``text``, preserving all other columns.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Documents whose text is fully
    removed are dropped; null and empty texts are left unchanged.
    """
    match_col = unique_column_name(docs, "found")
    spans = col(match_col)["spans"]
    remaining_text = _apply_to_text_bytes(
        lambda data: _remove_spans(
            data, transform(spans, lambda span: _expand_to_utf8_boundaries(data, span))
        )
    )
    joined_df = join_to_documents(
        docs, find_repeated_spans(docs, min_length), "left", match_col
    )
    deduped_df = joined_df.withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(remaining_text)
    )
    return deduped_df.filter(spans.isNull() | (col("text") != "")).drop(match_col)


def find_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each distinct document that ``remove_repeats`` modifies."""
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    with CorpusScratch(docs.sparkSession) as scratch:
        eligible_df = select_texts(docs).filter(
            isnotnull("doc_id") & (octet_length("text") >= min_length)
        )
        texts_df = with_row_keys(eligible_df, scratch).distinct
        anchors = find_shared_keys(
            texts_df,
            lambda texts: _anchors_by_text(texts, min_length),
            lambda batch: batch.drop_columns("frequencies"),
            "row_key long, keys array<long>",
            scratch,
        )
        candidates_df = texts_df.join(scratch.save(anchors.shared), "row_key")
        regions_df = scratch.save(
            candidates_df.withColumn("text_hash", text_hash()).mapInArrow(
                lambda batches: _find_shared_regions(batches, min_length),
                "row_key long, doc_id long, text_hash long, start long, text binary",
            )
        )
        spans = _find_spans_in_regions(regions_df, anchors.hot, min_length)
        doc_keys_df = regions_df.select("row_key", "doc_id", "text_hash").distinct()
        return checkpoint_result(doc_keys_df.join(spans, "row_key").drop("row_key"))


def _find_spans_in_regions(
    regions_df: DataFrame, hot: pa.Array, length: int
) -> DataFrame:
    total_bytes = regions_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = bucket_count(regions_df.sparkSession, _PIECE_GROWTH * total_bytes)
    by_anchor = BucketSpec(_PIECE_SCHEMA, "anchor", n_buckets)
    by_row = BucketSpec(_WINDOWS_SCHEMA, "row_key", n_buckets)
    pieces_df = regions_df.mapInArrow(
        lambda batches: pack_records(_route_pieces(batches, hot, length), by_anchor),
        PACKED_SCHEMA,
    )
    windows_df = map_buckets(
        pieces_df,
        by_anchor,
        lambda buckets: pack_records(_resolve_buckets(buckets, length), by_row),
        PACKED_SCHEMA,
    )
    schema = "row_key long, spans array<struct<start: int, end: int>>"
    return map_buckets(
        windows_df,
        by_row,
        lambda buckets: (_merge_spans(bucket, length) for bucket in buckets),
        schema,
    )


class _Pieces(NamedTuple):
    """Columnar representation of a batch of pieces.

    Piece ``i`` has ``counts[i]`` windows and begins at offset ``starts[i]`` in text ``texts[i]``, which is offset
    ``places[i]`` in ``data``.
    """

    data: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def _split_into_pieces(texts: pa.Array, length: int) -> _Pieces:
    """Split texts into pieces. Each text must contain at least one window."""
    data, offsets = arrays.string_buffers(texts)
    past_last_window = offsets[1:] - length + 1
    is_boundary = np.zeros(past_last_window[-1] + 1, bool)
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = is_boundary[
        ::_SLAB_SIZE
    ] = True
    anchors = []
    for slab_start in range(0, past_last_window[-1], _SLAB_SIZE):
        slab_anchors = _window_anchors(
            data[slab_start : slab_start + _SLAB_SIZE + length - 1], length
        )
        boundaries = is_boundary[slab_start : slab_start + len(slab_anchors)]
        boundaries[1:] |= slab_anchors[1:] != slab_anchors[:-1]
        anchors.append(slab_anchors[np.flatnonzero(boundaries)])

    boundaries = np.flatnonzero(is_boundary)
    text_ids = arrays.segment_ids(np.diff(np.searchsorted(boundaries[:-1], offsets)))
    valid_idx = np.flatnonzero(boundaries[:-1] < past_last_window[text_ids])
    positions = boundaries[valid_idx]
    text_ids = text_ids[valid_idx]
    anchors = np.concatenate(anchors)[valid_idx]
    return _Pieces(
        data,
        positions,
        text_ids,
        positions - offsets[text_ids],
        np.diff(boundaries)[valid_idx],
        anchors,
    )


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of every window. Both the substring hashes and the sliding minimum are built by doubling."""
    # Longer substrings give fewer chance matches; shorter ones give fewer pieces.
    substring_length = max(8, length * 16 // 25)
    hashes = arrays.mix64(eight_byte_keys(data).astype(np.uint64))
    covered = 8
    while step := min(covered, substring_length - covered):
        hashes = arrays.mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        covered = covered + step
    covered = 1
    while step := min(covered, length - substring_length + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _anchors_by_text(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    pieces = _split_into_pieces(texts, length)
    return pieces.anchors, np.bincount(pieces.texts, minlength=len(texts))


def _find_shared_regions(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the text regions in which every window's anchor is one of the shared anchors in ``keys``."""
    for chunk in arrays.iter_chunks(batches):
        pieces = _split_into_pieces(chunk["text"], length)
        is_shared = pc.is_in(
            pieces.anchors.view(np.int64), chunk["keys"].flatten()
        ).to_numpy(zero_copy_only=False)
        run_starts, sizes = arrays.find_runs(
            is_shared, pieces.texts, pieces.starts // _REGION_WINDOWS
        )
        n_windows = arrays.segment_sums(pieces.counts, sizes)[is_shared[run_starts]]
        run_starts = run_starts[is_shared[run_starts]]
        regions = chunk.select(["row_key", "doc_id", "text_hash"]).take(
            pieces.texts[run_starts]
        )
        text = arrays.substrings(
            pieces.data, pieces.places[run_starts], n_windows + length - 1
        )
        yield regions.append_column(
            "start", pa.array(pieces.starts[run_starts])
        ).append_column("text", text)


def _route_pieces(
    regions: Batches, hot: pa.Array, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces to shuffle. Pieces with a hot anchor are exploded into windows keyed by content hash."""
    for chunk in arrays.iter_chunks(regions, limit=_REGION_WINDOWS):
        split = _split_into_pieces(chunk["text"], length)
        contents = arrays.substrings(
            split.data, split.places, split.counts + length - 1
        )
        pieces, resolved = _split_duplicate_pieces(
            _build_piece_batch(
                chunk, split.texts, split.starts, split.counts, split.anchors, contents
            )
        )
        is_hot = pc.is_in(pieces["anchor"], hot)
        yield from (resolved, pieces.filter(pc.invert(is_hot)))
        yield from _split_duplicate_pieces(
            _explode_windows(pieces.filter(is_hot), length)
        )


def _build_piece_batch(
    parents: pa.RecordBatch,
    parent_idx: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    contents: pa.Array,
) -> pa.RecordBatch:
    """Build unresolved pieces at offsets ``starts`` within rows ``parent_idx`` of the parent regions or pieces."""
    row_keys, doc_ids, parent_starts = (
        parents[name].to_numpy()[parent_idx] for name in ("row_key", "doc_id", "start")
    )
    sources = np.full(len(parent_idx), _OPEN)
    return pa.record_batch(
        [row_keys, parent_starts + starts, counts, sources, doc_ids, anchors, contents],
        _PIECE_SCHEMA,
    )


def _explode_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    (data, offsets), counts = (
        arrays.string_buffers(pieces["bytes"]),
        pieces["count"].to_numpy(),
    )
    piece_ids = arrays.segment_ids(counts)
    positions = arrays.concat_ranges(offsets[:-1], counts)
    sliding_view = np.ndarray(
        (max(len(data) - length + 1, 0), length), np.uint8, data, strides=(1, 1)
    )
    windows = arrays.to_binary_array(
        sliding_view[positions].ravel(), np.arange(len(positions) + 1) * length
    )
    return _build_piece_batch(
        pieces,
        piece_ids,
        positions - offsets[piece_ids],
        np.ones_like(positions),
        arrays.hash_strings(windows),
        windows,
    )


def _split_duplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Pre-aggregate map-side: split pieces into first occurrences and resolved duplicates that need no more matching.

    Which pieces are resolved depends on which share a chunk. The input is a materialized table, so a retried task
    resolves the same ones.
    """
    content_ids = pieces["bytes"].dictionary_encode().indices.to_numpy()
    row_keys, starts, doc_ids = (
        pieces[name].to_numpy() for name in ("row_key", "start", "doc_id")
    )
    order = np.lexsort((starts, doc_ids, content_ids))
    first_idx = order[arrays.change_mask(content_ids[order])][content_ids]
    is_self_repeat = (row_keys == row_keys[first_idx]) & (starts > starts[first_idx])
    sources = np.where(
        doc_ids > doc_ids[first_idx],
        _REPEATED,
        np.where(is_self_repeat, starts[first_idx], _OPEN),
    )
    is_resolved = sources != _OPEN
    empty_bytes = arrays.to_binary_array(
        np.zeros(0, np.uint8), np.zeros(is_resolved.sum() + 1)
    )
    columns = [
        row_keys,
        starts,
        pieces["count"].to_numpy(),
        sources,
        doc_ids,
        row_keys.view(np.uint64),
    ]
    return pieces.filter(~is_resolved), pa.record_batch(
        [*(column[is_resolved] for column in columns), empty_bytes], _PIECE_SCHEMA
    )


def _resolve_buckets(buckets: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for bucket in buckets:
        is_unresolved = bucket["source"].to_numpy() == _OPEN
        yield bucket.select(_WINDOWS_SCHEMA.names).filter(~is_unresolved)
        if is_unresolved.any():
            yield _find_repeated_windows(bucket.filter(is_unresolved), length)


def _find_repeated_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that also occur in an earlier document in the bucket."""
    row_keys, starts, counts, doc_ids = (
        pieces[name].to_numpy() for name in ("row_key", "start", "count", "doc_id")
    )
    contents = pieces["bytes"].dictionary_encode()
    content_ids, (data, offsets) = contents.indices.to_numpy(), arrays.string_buffers(
        contents.dictionary
    )
    anchors = np.zeros(len(offsets) - 1, np.uint64)
    min_doc_ids = np.full(len(offsets) - 1, doc_ids.max())
    anchors[content_ids] = pieces["anchor"].to_numpy()
    np.minimum.at(min_doc_ids, content_ids, doc_ids)

    order = np.argsort(anchors)
    sizes = np.diff(offsets)[order] - length + 1
    suffixes = suffix_array(
        data,
        arrays.concat_ranges(offsets[order], sizes),
        np.repeat(anchors[order], sizes),
        length,
    )
    group_starts = np.flatnonzero(~shares_prefix_with_previous(data, suffixes, length))

    # Index the distinct pieces' windows contiguously, and give each the minimum doc id of its suffix array group.
    suffix_content_ids = np.repeat(
        np.arange(len(min_doc_ids), dtype=np.int32), np.diff(offsets)
    )[suffixes].astype(np.int64)
    earliest_doc_ids = np.empty(len(suffixes), np.int64)
    earliest_doc_ids[suffixes - suffix_content_ids * (length - 1)] = np.repeat(
        np.minimum.reduceat(min_doc_ids[suffix_content_ids], group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    first_window_ids = (offsets - np.arange(len(offsets)) * (length - 1))[content_ids]
    piece_ids = arrays.segment_ids(counts)
    window_ids = arrays.concat_ranges(first_window_ids, counts)
    is_repeated = earliest_doc_ids[window_ids] < doc_ids[piece_ids]

    run_starts, sizes = arrays.find_runs(is_repeated, piece_ids)
    run_starts, sizes = (
        run_starts[is_repeated[run_starts]],
        sizes[is_repeated[run_starts]],
    )
    piece_ids = piece_ids[run_starts]
    doc_offsets = (
        starts[piece_ids] + window_ids[run_starts] - first_window_ids[piece_ids]
    )
    return pa.record_batch(
        [row_keys[piece_ids], doc_offsets, sizes, np.full(len(sizes), _REPEATED)],
        _WINDOWS_SCHEMA,
    )


def _merge_spans(windows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge a bucket's windows into maximal spans per document, omitting documents with no spans."""
    order = np.lexsort((windows["start"].to_numpy(), windows["row_key"].to_numpy()))
    row_keys, *columns = (column.to_numpy()[order] for column in windows.columns)
    run_starts, sizes = arrays.find_runs(row_keys)
    spans_by_doc = [
        _windows_to_spans(*(column[start : start + size] for column in columns), length)
        for start, size in zip(run_starts, sizes)
    ]
    counts = np.array([len(spans) for spans in spans_by_doc])
    bounds = np.concatenate(spans_by_doc).astype(np.int32)
    spans = pa.StructArray.from_arrays([bounds[:, 0], bounds[:, 1]], ["start", "end"])
    return pa.record_batch(
        {"row_key": row_keys[run_starts], "spans": arrays.to_list_array(spans, counts)}
    ).filter(counts > 0)


def _windows_to_spans(
    starts: np.ndarray, counts: np.ndarray, sources: np.ndarray, length: int
) -> np.ndarray:
    """Convert one document's window runs, sorted by start, to spans as (start, end) rows."""
    is_self_repeat = sources >= 0
    ends = starts + counts
    windows = _merge_intervals(starts[~is_self_repeat], ends[~is_self_repeat])
    if is_self_repeat.any():
        is_repeated = np.zeros(ends.max(), bool)
        for start, end in windows.tolist():
            is_repeated[start:end] = True
        for start, count, source in np.stack([starts, counts, sources], axis=1)[
            is_self_repeat
        ].tolist():
            is_repeated[start : start + count] |= is_repeated[source : source + count]
        windows = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
    return _merge_intervals(windows[:, 0], windows[:, 1] + length - 1)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into (start, end) rows. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.stack(
        [
            np.append(starts[:1], starts[gaps + 1]),
            np.append(max_ends[gaps], max_ends[-1:]),
        ],
        axis=1,
    )


def _apply_to_text_bytes(function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to the text's bytes, bound to a lambda variable so they are copied once, not once per span."""
    return transform(array(text_or_empty().cast("binary")), function)[0]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted spans from the binary text and return the remainder as a string."""
    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array(F.length(text)))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _expand_to_utf8_boundaries(text: Column, span: Column) -> Column:
    """Expand the span to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * distance for distance in range(3)]
        return coalesce(
            *[
                when(~substring(text, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            ],
            offset + 3 * step,
        )

    return struct(
        find_boundary(span["start"], -1).alias("start"),
        find_boundary(span["end"], 1).alias("end"),
    )
