"""Detect benchmark contamination in a corpus using only Spark built-in functions.

Words are upper-cased runs of letters and digits, so matching ignores case, spacing and punctuation. In scripts
without spaces, each character is a word. A passage is represented as a set of word shingles, weighted by length
because longer words tend to be rarer.

1. Generate *windows*: document spans with the same word count as a benchmark item. Windows with too few benchmark
   shingles to reach the threshold for any item are pruned, which does not affect the result.
2. Generate candidate pairs by joining windows to items on each item's rarest shingles. Enough are indexed that the
   rest alone can't reach the threshold, so no match is missed (prefix filtering; Bayardo, Ma and Srikant, 2007).
3. Verify each candidate with the exact cosine similarity of the weighted shingles.

Passing a radius replaces step 2 with an approximate search over 64-bit SimHash fingerprints (Charikar, 2002), split
into blocks. Two fingerprints within the Hamming radius nearly match in at least one block, so joining on the blocks
finds all such pairs (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.documents import (
    CorpusScratch,
    join_to_documents,
    checkpoint_result,
    text_hash,
    select_texts,
    text_or_empty,
    with_row_keys,
)
from tillhouse.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
# Longer items are split into equal parts, which are matched independently.
MAX_ITEM_WORDS = 128
# Broadcast up to this many benchmark shingles (about 50 MB). Larger benchmarks use a shuffle join.
MAX_BROADCAST_SHINGLES = 1_000_000

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_WORD_PATTERN = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPTS}]]+|[{_WORD_CHARS}]"
_BLOCK_BITS = (11, 11, 11, 11, 10, 10)
# This cap keeps a passage's total weight below 2 ** 15, so four weight sums can be packed into one long.
_MAX_WEIGHT = 255
_LANE_BITS = 16
_LANE_OFFSETS = range(0, 64, _LANE_BITS)
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the highest ``similarity`` per row.

    See ``find_benchmark_matches`` for options and edge cases. Uncontaminated documents have a similarity of 0.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, **options).groupBy(
        *_DOCUMENT_KEY
    )
    matches_by_doc = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_keys = select_texts(docs).select("doc_id", text_hash().alias("text_hash"))
    return lookup_join(
        doc_keys, matches_by_doc, _DOCUMENT_KEY, match_nulls=True
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all input columns."""
    return join_to_documents(
        docs,
        find_benchmark_matches(docs, benchmark, **options).select(*_DOCUMENT_KEY),
        "left_anti",
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int | None = None,
) -> DataFrame:
    """Return one row per distinct document (``doc_id``, ``text_hash``) and matching ``item_id`` in ``benchmark``.

    A document matches an item if any of its windows has a ``similarity`` of at least ``threshold``. ``first_word``
    (zero-based) and ``n_words`` locate the most similar window, with ties broken by earliest position.

    With ``radius``, only windows within that Hamming distance of the item are considered, so matches can be missed:
    at a cosine similarity of 0.75, fingerprints differ in 15 bits on average, but any distance is possible.

    Null text is treated as empty. Items shorter than the shingle size ``words`` never match. A document shorter than an
    item forms a single window. Null and duplicate document or item ids are ordinary values. Other columns are ignored.
    """
    if not (
        0 < threshold <= 1
        and 0 <= (radius or 0) <= 64
        and 1 <= words <= MAX_ITEM_WORDS // 2
    ):
        raise ValueError("threshold, radius or words is out of range")
    with CorpusScratch(docs.sparkSession) as scratch:
        items = scratch.save(
            _with_fingerprint(_build_item_passages(benchmark, words), words)
        )
        texts = with_row_keys(select_texts(docs), scratch).distinct
        starts = scratch.save(_promising_starts(texts, items, words, threshold))
        windows = scratch.save(_build_windows(texts, starts))
        # Deduplicate so that a passage appearing in many documents is compared only once.
        passages = windows.select("passage", "n_words").distinct()
        if radius is None:
            candidates = _join_on_rare_shingles(
                passages, items, words, threshold, scratch
            )
        else:
            candidates = join_within_hamming_radius(
                scratch.save(_with_fingerprint(passages, words)), items, radius
            )
        passage_matches = _verified(candidates, items, words, threshold)

        best_window = F.max(
            struct("similarity", (-col("first_word")).alias("earliness"), "n_words")
        ).alias("best")
        doc_matches = (
            lookup_join(windows, passage_matches, ["passage", "n_words"], "inner")
            .groupBy(*_DOCUMENT_KEY, "item_id")
            .agg(best_window)
        )
        first_word = (-col("best.earliness")).alias("first_word")
        return checkpoint_result(
            doc_matches.select(
                *_DOCUMENT_KEY, "item_id", "best.similarity", first_word, "best.n_words"
            )
        )


def simhash(shingles: Column) -> Column:
    """Compute a 64-bit SimHash. A bit is set if the shingle hashes with that bit carry over half the total weight."""
    low_bit_mask = sum(1 << lane for lane in _LANE_OFFSETS)
    shifts = range(_LANE_BITS)
    weighted_hashes = transform(
        shingles, lambda shingle: array(xxhash64(shingle), _shingle_weight(shingle))
    )

    def accumulate_weights(sums: Column, weighted_hash: Column) -> Column:
        bits = [
            shiftrightunsigned(weighted_hash[0], shift).bitwiseAND(low_bit_mask)
            for shift in shifts
        ]
        return array(
            *[sums[shift] + weighted_hash[1] * bits[shift] for shift in shifts],
            sums[_LANE_BITS] + weighted_hash[1],
        )

    def build_fingerprint(sums: Column) -> Column:
        def compute_majority_bit(shift: int, lane: int) -> Column:
            weight = shiftright(sums[shift], lane).bitwiseAND((1 << _LANE_BITS) - 1)
            return shiftleft((2 * weight > sums[_LANE_BITS]).cast("long"), lane + shift)

        return reduce(
            lambda x, y: x.bitwiseOR(y),
            [
                compute_majority_bit(shift, lane)
                for shift in shifts
                for lane in _LANE_OFFSETS
            ],
        )

    return aggregate(
        weighted_hashes,
        array_repeat(lit(0).cast("long"), _LANE_BITS + 1),
        accumulate_weights,
        build_fingerprint,
    )


def join_within_hamming_radius(
    passages: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join passages to each distinct ``item_fingerprint`` with equal ``n_words`` within Hamming distance ``radius``.

    Each item is indexed under every value obtained by flipping up to ``radius // blocks`` bits in one of its blocks.
    """
    max_flips = radius // len(_BLOCK_BITS)
    masks = [
        [mask for mask in range(1 << bits) if mask.bit_count() <= max_flips]
        for bits in _BLOCK_BITS
    ]
    flip_mask = explode(
        from_json(lit(json.dumps(masks)), "array<array<long>>")[col("block")]
    ).alias("mask")
    join_keys = ["n_words", "fingerprint"]

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocks = posexplode(array(*_split_fingerprint(col("fingerprint")))).alias(
            "block", "value"
        )
        return df.select(*join_keys).distinct().select(*join_keys, blocks)

    index = (
        explode_blocks(items)
        .select("*", flip_mask)
        .withColumn("value", col("value").bitwiseXOR(col("mask")))
    )
    index = index.drop("mask").withColumnRenamed("fingerprint", "item_fingerprint")
    differing_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    # A pair can match on several blocks, so deduplicate by keeping only the first.
    first_matching_block = coalesce(
        *[
            when(bit_count(bits) <= max_flips, block)
            for block, bits in enumerate(_split_fingerprint(differing_bits))
        ]
    )
    join_conditions = [
        bit_count(differing_bits) <= radius,
        col("block") == first_matching_block,
    ]
    pairs = lookup_join(
        explode_blocks(passages),
        index,
        ["n_words", "block", "value"],
        "inner",
        only_if=join_conditions,
    )
    return lookup_join(
        passages, pairs.select(*join_keys, "item_fingerprint"), join_keys, "inner"
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    return [
        shiftrightunsigned(fingerprint, sum(_BLOCK_BITS[:block])).bitwiseAND(
            (1 << bits) - 1
        )
        for block, bits in enumerate(_BLOCK_BITS)
    ]


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(upper(text), lit(_WORD_PATTERN), 0)


def _shingle_weight(shingle: Column) -> Column:
    return least(length(shingle), lit(_MAX_WEIGHT)).cast("long")


def _squared_norm(shingles: Column) -> Column:
    return aggregate(
        shingles,
        lit(0.0),
        lambda total, shingle: total + F.pow(_shingle_weight(shingle), 2),
    )


def _build_shingles(passage: Column, shingle_size: int) -> Column:
    """Return the distinct shingles of a passage, which must have at least ``shingle_size`` space-separated words."""

    def to_shingles(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - shingle_size + 1)
        return array_distinct(
            transform(
                starts,
                lambda start: array_join(F.slice(words, start, shingle_size), " "),
            )
        )

    # Bind the words to a lambda variable so that the passage is split once rather than once per shingle.
    return transform(array(split(passage, " ")), to_shingles)[0]


def _with_fingerprint(passages: DataFrame, shingle_size: int) -> DataFrame:
    return passages.withColumn(
        "fingerprint", simhash(_build_shingles(col("passage"), shingle_size))
    )


def _build_item_passages(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``item_id``, ``passage`` and ``n_words`` for each benchmark item, splitting long items into parts."""
    items = benchmark.select(
        "item_id", _extract_words(text_or_empty()).alias("words")
    ).filter(size("words") >= shingle_size)
    parts = items.withColumn("parts", ceil(size("words") / MAX_ITEM_WORDS))
    parts = parts.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    start, end = (
        expr(f"int((part + {offset}) * size(words) div parts)") for offset in (0, 1)
    )
    passage = array_join(F.slice("words", start + 1, end - start), " ")
    return parts.select(
        "item_id", passage.alias("passage"), (end - start).alias("n_words")
    ).distinct()


def _promising_starts(
    texts: DataFrame, items: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each document's ``starts``: start offset ranges of the ``n_words`` windows that may reach the threshold.

    A matching window must cover at least ``threshold ** 2`` of the item's squared norm. A shingle's ``share`` is the
    largest fraction it contributes to the squared norm of any item of that length.
    """
    item_shingles = items.select(
        "n_words", _build_shingles(col("passage"), shingle_size).alias("all")
    )
    item_shingles = item_shingles.select(
        "n_words",
        _squared_norm(col("all")).alias("norm"),
        explode("all").alias("shingle"),
    )
    shingle_hash = xxhash64(
        *[split("shingle", " ")[offset] for offset in range(shingle_size)]
    ).alias("key")
    share = F.pow(_shingle_weight(col("shingle")), 2) / col("norm")
    shingle_shares = item_shingles.groupBy(shingle_hash, "n_words").agg(
        F.max(share).alias("share")
    )

    doc_words = texts.select(
        "doc_id",
        text_hash().alias("text_hash"),
        _extract_words(col("text")).alias("words"),
    )
    positions = when(
        size("words") >= shingle_size, sequence(lit(0), size("words") - shingle_size)
    )
    shingle_hash = xxhash64(
        *[col("words")[col("place") + offset] for offset in range(shingle_size)]
    ).alias("key")
    doc_shingles = doc_words.withColumn("place", explode(positions)).select(
        *_DOCUMENT_KEY, "place", shingle_hash
    )
    if (items.agg(F.sum("n_words")).first()[0] or 0) <= MAX_BROADCAST_SHINGLES:
        hits = doc_shingles.join(broadcast(shingle_shares), "key")
    else:
        hits = lookup_join(doc_shingles, shingle_shares, "key", "inner")

    # Assign each window to its first hit. The window starting at that hit gives an upper bound on its total share.
    window_spec = Window.partitionBy(*_DOCUMENT_KEY, "n_words").orderBy(
        col("place") / (col("n_words") - shingle_size + 0.5)
    )
    after_previous_hit = lag("place", default=-1).over(window_spec) + 1
    scored_hits = hits.withColumns(
        {
            "most": F.sum("share").over(window_spec.rangeBetween(0, 1)),
            "earliest": greatest(
                after_previous_hit, col("place") - col("n_words") + shingle_size
            ),
        }
    )
    candidate_ranges = scored_hits.filter(
        (col("most") >= threshold**2 - 1e-9) & (col("earliest") <= col("place"))
    )
    return candidate_ranges.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("n_words", "earliest", "place")).alias("starts")
    )


def _build_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    candidate_docs = join_to_documents(texts, starts, "inner", "found").select(
        "found.*", _extract_words(col("text")).alias("words")
    )
    ranges = candidate_docs.select(*_DOCUMENT_KEY, "words", inline("starts"))
    windows = ranges.withColumn("first_word", explode(sequence("earliest", "place")))
    passage = array_join(F.slice("words", col("first_word") + 1, col("n_words")), " ")
    return windows.select(
        *_DOCUMENT_KEY, "first_word", "n_words", passage.alias("passage")
    )


def _join_on_rare_shingles(
    passages: DataFrame,
    items: DataFrame,
    shingle_size: int,
    threshold: float,
    scratch: CorpusScratch,
) -> DataFrame:
    """Join passages to each distinct candidate ``item_fingerprint`` with equal ``n_words``, using prefix filtering.

    Each item's shingles are indexed rarest first, until the remainder covers less than ``threshold ** 2`` of its
    squared norm. As a result, boilerplate shared by many items rarely joins a passage to all of them.
    """
    shingles = _build_shingles(col("passage"), shingle_size)
    join_keys = ["n_words", "key"]
    item_shingles = items.select(
        "passage", "n_words", col("fingerprint").alias("item_fingerprint")
    ).distinct()
    item_shingles = item_shingles.withColumn(
        "item", monotonically_increasing_id()
    ).withColumn("shingle", explode(shingles))
    item_shingles = item_shingles.withColumns(
        {
            "key": xxhash64("shingle"),
            "square": F.pow(_shingle_weight(col("shingle")), 2),
        }
    )
    # Materialise the generated ids so that they stay stable if a downstream task is retried.
    item_shingles = scratch.save(item_shingles.drop("passage", "shingle"))
    passages = scratch.save(
        passages.withColumn("number", monotonically_increasing_id())
    )

    item_spec = Window.partitionBy("item")
    cumulative_spec = item_spec.orderBy(desc("count"), "square", "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_share = F.sum("square").over(cumulative_spec) / F.sum("square").over(
        item_spec
    )
    ranked = lookup_join(
        item_shingles, item_shingles.groupBy(*join_keys).count(), join_keys, "inner"
    ).withColumn("rest", cumulative_share)
    index = scratch.save(
        ranked.filter(col("rest") >= threshold**2 - 1e-9).select(
            *join_keys, "item_fingerprint"
        )
    )

    passage_shingles = passages.select(
        "number", "n_words", explode(shingles).alias("key")
    ).withColumn("key", xxhash64("key"))
    pairs = (
        lookup_join(passage_shingles, index, join_keys, "inner")
        .select("number", "item_fingerprint")
        .distinct()
    )
    return passages.join(pairs, "number").drop("number")


def _verified(
    candidates: DataFrame, items: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return ``passage``, ``n_words``, ``item_id`` and cosine ``similarity`` for candidates that meet the threshold."""
    item_shingles = col("theirs")
    passage_shingles = col("ours")
    shingles = _build_shingles(col("passage"), shingle_size)
    items = items.select(
        "n_words",
        col("fingerprint").alias("item_fingerprint"),
        "item_id",
        shingles.alias("theirs"),
    )
    pairs = lookup_join(
        candidates, items, ["n_words", "item_fingerprint"], "inner"
    ).withColumn("ours", shingles)
    cosine = _squared_norm(array_intersect(passage_shingles, item_shingles)) / sqrt(
        _squared_norm(passage_shingles) * _squared_norm(item_shingles)
    )
    # Filter with explode: a plain filter would be pushed down into the join and the cosine recomputed afterwards.
    filtered_similarity = explode(
        F.filter(array(cosine), lambda similarity: similarity >= threshold)
    )
    return pairs.select(
        "passage", "n_words", "item_id", filtered_similarity.alias("similarity")
    )
