"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted by ascending frequency. Two sets can only reach the threshold if their first few shingles,
their *prefixes*, overlap, so prefix shingles are the join key. Length, positional and bitmap filters are part of the
join condition; each remaining candidate pair goes through the suffix filter and is then verified once.

Shingles are compared by a hash truncated to 55 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches
from tillhouse.llm.documents import (
    CorpusScratch,
    unique_column_name,
    join_to_documents,
    checkpoint_result,
    text_hash,
    select_texts,
    with_row_keys,
)
from tillhouse.llm.shared_keys import find_shared_keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import anti_join, lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import Scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Documents that share a prefix shingle are compared in tiles (salt buckets) of about this size.
TILE_SIZE = 256
_BITMAP_WORDS = 8
_SUFFIX_FILTER_DEPTH = 2
_HASH_BITS = 55


class SimilarPairs(NamedTuple):
    """The result of the similarity join. Documents with identical shingle sets share one representative."""

    # ``doc_id``, ``text_hash``, ``n_shingles`` and the ``representative`` key for every input row.
    members: DataFrame
    # ``left`` < ``right`` and their ``similarity``, for every pair of representatives that meets the threshold.
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    A document's shingles are the distinct word n-grams (n = ``words``) of its ASCII-lowercased text, or the whole text
    if it is shorter. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and ``is_first`` marks the document with that id (ties are broken by
    the smallest hash).

    Null and blank texts have no shingles and no links. Rows with the same id are separate documents unless their texts
    are equal too. Null ids sort last. Other columns are ignored.

    To avoid quadratic work on a group of near duplicates, each document is first compared with one centre document per
    prefix shingle, and after that only with documents in other components.
    """
    ratio = _to_fraction(threshold)
    with CorpusScratch(docs.sparkSession) as scratch:
        members, sets = _build_shingle_sets(docs, words, ratio, scratch)
        centre_pairs = scratch.save(
            _verified(_pair_with_centres(sets, ratio), sets, ratio)
        )
        initial_components = scratch.save(
            connected_components(
                centre_pairs.filter("linked").select("left", "right"), scratch
            )
        )

        labelled = _with_root(sets, "row_key", initial_components, "label")
        candidates = anti_join(
            _find_cross_label_pairs(labelled, ratio, scratch),
            centre_pairs.select("left", "right"),
        )
        edges = (
            _verified(candidates, sets, ratio).filter("linked").select("left", "right")
        )
        components = connected_components(edges.union(initial_components), scratch)

        grouped = scratch.save(
            _with_root(members, "representative", components, "root")
        )
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
        first_docs = grouped.groupBy("root").agg(F.min(sort_key).alias("first"))
        component_cols = [
            col("first.doc_id").alias("component_id"),
            equal_null(sort_key, "first").alias("is_first"),
        ]
        return checkpoint_result(
            lookup_join(grouped, first_docs, "root").select(
                "doc_id", "text_hash", "n_shingles", *component_cols
            )
        )


def remove_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one copy of the first document in each of the ``near_duplicate_groups``, with all its columns."""
    first_docs = (
        near_duplicate_groups(docs, words, threshold)
        .filter("is_first")
        .groupBy("doc_id", "text_hash")
        .count()
    )
    dedup_key = unique_column_name(docs, "first")
    unique_docs = join_to_documents(
        docs, first_docs.filter(col("count") == 1), "left_semi"
    )
    duplicate_keys = first_docs.filter(col("count") > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_to_documents(docs, duplicate_keys, "inner", dedup_key)
        .dropDuplicates([dedup_key])
        .drop(dedup_key)
    )


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarPairs:
    """Find all links as defined by ``near_duplicate_groups``. Their number is quadratic in the size of a group.

    A representative's key is its ``doc_id`` if that is unique and not null, and a hash otherwise.
    """
    ratio = _to_fraction(threshold)
    with CorpusScratch(docs.sparkSession) as scratch:
        members, sets = _build_shingle_sets(docs, words, ratio, scratch)
        pairs = _find_cross_label_pairs(
            sets.withColumn("label", col("row_key")), ratio, scratch
        )
        return SimilarPairs(
            checkpoint_result(members),
            checkpoint_result(
                _verified(pairs, sets, ratio).filter("linked").drop("linked")
            ),
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(
    docs: DataFrame, words: int, ratio: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return ``SimilarPairs.members`` and the shingle sets of representatives whose prefix has a shared shingle."""
    all_rows, texts = with_row_keys(select_texts(docs), scratch)
    set_schema = "row_key long, n_shared long, shingles array<long>, bitmap array<long>, digest binary"
    shingles = find_shared_keys(
        texts,
        lambda chunk: _hash_shingles(chunk, words),
        _order_by_frequency,
        set_schema,
        scratch,
    )
    sizes = shingles.sizes.withColumnRenamed("n_keys", "size")

    # Shingles unique to one document sort first, so only their count matters.
    shared = scratch.save(shingles.shared).join(sizes, "row_key")
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    sets = shared.withColumn("prefix_length", col("n_shared") - min_overlap + 1).filter(
        col("prefix_length") > 0
    )

    fully_shared = sets.filter(col("n_shared") == col("size")).select(
        "row_key", "digest"
    )
    representatives = fully_shared.groupBy("digest").agg(F.min("row_key").alias("root"))
    duplicates = lookup_join(fully_shared, representatives, "digest").filter(
        col("row_key") != col("root")
    )
    duplicates = scratch.save(duplicates.select(col("row_key").alias("node"), "root"))

    doc_sizes = lookup_join(
        all_rows.select("row_key", "doc_id", text_hash().alias("text_hash")),
        sizes,
        "row_key",
    )
    members = _with_root(
        doc_sizes, "row_key", duplicates, "representative"
    ).withColumnRenamed("size", "n_shingles")
    distinct_sets = anti_join(
        sets, duplicates.select(col("node").alias("row_key"))
    ).drop("digest")
    return members.drop("row_key"), scratch.save(distinct_sets)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    starts = arrays.lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.lengths)] = arrays.hash_strings(
        words.distinct
    )[words.codes]
    hashes = padded[: starts[-1]]
    for offset in range(1, width):
        hashes = arrays.mix64(hashes) + padded[offset : offset + starts[-1]]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return hashes[arrays.concat_ranges(starts[:-1], counts)], counts


def _order_by_frequency(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort shingles by frequency, packing each one's log-scaled frequency into the bits above its hash."""
    lengths = batch["keys"].value_lengths().to_numpy().astype(np.int64)
    hashes = (
        arrays.mix64(batch["keys"].flatten().to_numpy()) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    log_frequencies = np.minimum(
        8 * np.log2(batch["frequencies"].flatten().to_numpy()), 255
    ).astype(np.int64)
    shingles, lengths = arrays.sort_unique_segments(
        log_frequencies << _HASH_BITS | hashes, lengths
    )

    # Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the symmetric difference size.
    bitmaps = np.zeros(len(lengths) * _BITMAP_WORDS, np.int64)
    word_indices = (
        arrays.segment_ids(lengths) * _BITMAP_WORDS + (shingles >> 6) % _BITMAP_WORDS
    )
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (shingles & 63))
    return pa.record_batch(
        {
            "row_key": batch["row_key"],
            "n_shared": lengths,
            "shingles": arrays.to_list_array(shingles, lengths),
            "bitmap": arrays.to_list_array(
                bitmaps, np.full(len(lengths), _BITMAP_WORDS)
            ),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(lengths)[:-1])
            ],
        }
    )


def _with_root(
    df: DataFrame, node_col: str, components: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with each node's root, defaulting to the node itself if it is not in ``components``."""
    return lookup_join(df, components.toDF(node_col, name), node_col).withColumn(
        name, coalesce(name, node_col)
    )


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each prefix into one row per shared ``shingle``, with its ``position`` in the full sorted set."""
    prefix = posexplode(F.slice("shingles", 1, col("prefix_length").cast("int"))).alias(
        "place", "shingle"
    )
    position = col("size") - col("n_shared") + col("place")
    return sets.select("*", prefix).select(
        "shingle", "row_key", "size", position.alias("position"), *extra_cols
    )


def _pair_with_centres(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each document with the centre of each of its prefix shingles: the document with the fewest shingles before it."""
    postings = _build_prefix_postings(sets).select(
        "shingle", struct("position", "size", "row_key").alias("x")
    )
    centres = (
        postings.groupBy("shingle")
        .agg(F.min("x").alias("y"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return _distinct_pairs(
        lookup_join(
            postings,
            centres,
            "shingle",
            "inner",
            only_if=_length_and_position_filters(ratio),
        )
    )


def _find_cross_label_pairs(
    sets: DataFrame, ratio: Fraction, scratch: Scratch
) -> DataFrame:
    """Find all pairs of sets that differ in ``label``, share a prefix shingle and pass the filters."""
    postings = scratch.save(_get_multi_label_postings(sets, ratio))
    posting = struct("row_key", "size", "position", "label", "n_shared", "bitmap")
    # Every pair has a member outside the shingle's largest label, so only those postings are replicated to all tiles.
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    replicated = postings.filter("outside").select(
        "shingle", all_tiles.alias("tile"), posting.alias("x")
    )
    salted = postings.select(
        "shingle", pmod(xxhash64("row_key"), "tiles").alias("tile"), posting.alias("y")
    )

    x = col("x")
    y = col("y")
    join_keys = ["shingle", "tile"]
    total_size = x["size"] + y["size"]
    hamming_distance = sum(
        bit_count(x["bitmap"][word].bitwiseXOR(y["bitmap"][word]))
        for word in range(_BITMAP_WORDS)
    )
    min_difference = total_size - x["n_shared"] - y["n_shared"] + hamming_distance
    filters = [
        x["label"] != y["label"],
        *_length_and_position_filters(ratio),
        min_difference * (ratio.denominator + ratio.numerator)
        <= total_size * (ratio.denominator - ratio.numerator),
    ]
    # Tiles are small in bytes but expensive to process, so Spark must not coalesce their partitions.
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    pairs = replicated.repartition(n_partitions, *join_keys).join(
        salted.repartition(n_partitions, *join_keys), join_keys
    )
    return _distinct_pairs(pairs.filter(reduce(and_, filters)))


def _get_multi_label_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the postings of shingles with multiple labels, pruning those that cannot match even in the best case."""
    postings = _build_prefix_postings(sets, "label")
    min_aggs = [F.min(name).alias(name) for name in ("size", "position")]
    per_label = postings.groupBy("shingle", "label").agg(
        count("*").alias("n"), *min_aggs
    )
    per_shingle = per_label.groupBy("shingle").agg(
        count("*").alias("labels"),
        F.max(struct("n", "label"))["label"].alias("largest_label"),
        ceil(F.sum("n") / TILE_SIZE).alias("tiles"),
        struct(*min_aggs).alias("least"),
    )
    remaining, (numerator, denominator) = (
        col("size") - col("position"),
        ratio.as_integer_ratio(),
    )
    filters = [
        remaining * (denominator + numerator)
        >= (col("size") + col("least.size")) * numerator,
        remaining * (denominator - numerator)
        >= (col("position") + col("least.position")) * numerator,
    ]
    candidates = lookup_join(
        postings,
        per_shingle.filter(col("labels") > 1),
        "shingle",
        "inner",
        only_if=filters,
    )
    outside_largest_label = (col("label") != col("largest_label")).alias("outside")
    bitmaps = sets.select("row_key", "n_shared", "bitmap")
    return lookup_join(
        candidates.select(*postings.columns, "tiles", outside_largest_label),
        bitmaps,
        "row_key",
        "inner",
    )


def _length_and_position_filters(ratio: Fraction) -> list[Column]:
    """Build the conditions postings ``x`` and ``y`` must meet to be linked, assuming this is their first common shingle."""
    x, y, (numerator, denominator) = col("x"), col("y"), ratio.as_integer_ratio()
    max_overlap = least(x["size"] - x["position"], y["size"] - y["position"])
    return [
        x["row_key"] != y["row_key"],
        least(x["size"], y["size"]) * denominator
        >= greatest(x["size"], y["size"]) * numerator,
        max_overlap * (denominator + numerator) >= (x["size"] + y["size"]) * numerator,
    ]


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    keys = ["x.row_key", "y.row_key"]
    return joined.select(
        least(*keys).alias("left"), greatest(*keys).alias("right")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify candidate pairs against the threshold, adding ``linked`` and ``similarity`` (null unless linked)."""
    for side in ("left", "right"):
        set_struct = struct("size", "prefix_length", "shingles").alias(f"{side}_set")
        pairs = lookup_join(
            pairs, sets.select(col("row_key").alias(side), set_struct), side, "inner"
        )

    def verify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch["left_set"], batch["right_set"]
            total_sizes = x.field("size").to_numpy() + y.field("size").to_numpy()
            min_overlaps = -(
                -total_sizes * ratio.numerator // (ratio.denominator + ratio.numerator)
            )
            overlaps = np.fromiter(
                map(
                    _intersection_size,
                    _iter_ordered_sets(x),
                    _iter_ordered_sets(y),
                    min_overlaps,
                ),
                np.int64,
                len(total_sizes),
            )
            similarity = pa.array(
                overlaps / (total_sizes - overlaps), mask=overlaps < min_overlaps
            )
            yield pa.record_batch(
                {
                    "left": batch["left"],
                    "right": batch["right"],
                    "linked": overlaps >= min_overlaps,
                    "similarity": similarity,
                }
            )

    return pairs.mapInArrow(
        verify, "left long, right long, linked boolean, similarity double"
    )


def _iter_ordered_sets(sets: pa.StructArray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each set's shared shingles and the last shingle of its prefix."""
    for shingles, prefix_length in zip(
        sets.field("shingles"), sets.field("prefix_length").to_numpy()
    ):
        values = shingles.values.to_numpy()
        yield values, values[prefix_length - 1]


def _intersection_size(
    left: tuple[np.ndarray, int], right: tuple[np.ndarray, int], needed: int
) -> int:
    """Return the intersection size, or 0 if the suffix filter shows it is less than ``needed``."""
    (x, x_prefix_max), (y, y_prefix_max) = left, right
    i, j = (
        shingles.searchsorted(min(x_prefix_max, y_prefix_max), "right")
        for shingles in (x, y)
    )
    prefix_overlap = len(np.intersect1d(x[:i], y[:j], assume_unique=True))
    if (
        prefix_overlap + _intersection_upper_bound(x[i:], y[j:], _SUFFIX_FILTER_DEPTH)
        < needed
    ):
        return 0
    return prefix_overlap + len(np.intersect1d(x[i:], y[j:], assume_unique=True))


def _intersection_upper_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Bound the intersection size by recursively splitting both sets at ``y``'s median; matches cannot cross the split."""
    if not (depth and len(x) and len(y)):
        return min(len(x), len(y))
    mid = len(y) // 2
    lo = x.searchsorted(y[mid], "left")
    hi = x.searchsorted(y[mid], "right")
    left_bound = _intersection_upper_bound(x[:lo], y[:mid], depth - 1)
    return (
        left_bound
        + hi
        - lo
        + _intersection_upper_bound(x[hi:], y[mid + 1 :], depth - 1)
    )
