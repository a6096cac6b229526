"""Test benchmark matching against a brute-force search over all windows."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit, transform, xxhash64

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, create_df, collect_rows
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
    simhash,
    join_within_hamming_radius,
    drop_contaminated_documents,
)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string").withColumn(
        "words", lit("theirs")
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_best_window(text, item):
    def build_shingles(words):
        return {" ".join(words[start : start + 5]) for start in range(len(words) - 4)}

    def squared_norm(shingles):
        return sum(len(shingle) ** 2 for shingle in shingles)

    words, item = (
        re.findall(r"[^\W_]+", raw_text.upper()) for raw_text in (text, item)
    )
    item_shingles = build_shingles(item)
    windows = [
        build_shingles(words[start : start + len(item)])
        for start in range(len(words) - 4)
    ]
    cosines = [
        squared_norm(window & item_shingles)
        / math.sqrt(squared_norm(window) * squared_norm(item_shingles))
        for window in windows
    ]
    return max(cosines), cosines.index(max(cosines)), len(item)


def test_simhash_is_weighted_bitwise_majority(spark):
    shingle_rows = [
        (["a"],),
        (["ab", "cd"],),
        (generate_text(1, 40).split(),),
        ([f"{n}{'x' * 300}" for n in range(128)],),
    ]
    shingles_col = col("shingles")
    hashed_df = create_df(spark, shingle_rows, "shingles array<string>").select(
        "*", transform(shingles_col, lambda x: xxhash64(x))
    )
    for shingles, hashes, fingerprint in collect_rows(
        hashed_df.select("*", simhash(shingles_col))
    ):
        weights = [min(len(shingle), 255) for shingle in shingles]
        votes = [
            sum(weight * (value >> bit & 1) for weight, value in zip(weights, hashes))
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * votes[bit] > sum(weights))
        )


@pytest.mark.parametrize("radius", [0, 6, 17])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    neighbors = {
        item ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for item in items * 3
        for n_flips in range(21)
    }
    dfs = [
        create_df(
            spark,
            [(9, to_signed_int64(x)) for x in side],
            "n_words int, fingerprint long",
        )
        for side in (neighbors, items)
    ]
    expected = [
        (9, to_signed_int64(x), to_signed_int64(item))
        for x in neighbors
        for item in items
        if (x ^ item).bit_count() <= radius
    ]
    assert to_multiset(join_within_hamming_radius(*dfs, radius)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_window_pruning_preserves_all_matches(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast_limit)
    items = [
        (n, generate_text(f"item {n}", length))
        for n, length in enumerate([5, 14, 30, 30, 59])
    ]
    quotes = [
        replace_random_words(text, n, n % 3).split()[n % 7 :]
        for n in range(14)
        for _, text in items
    ]
    rows = [
        (n, " ".join([generate_text(n, n % 4 * 3), *quote, generate_text(-n - 0.5, 6)]))
        for n, quote in enumerate(quotes)
    ]
    rows.append((99, items[4][1][:-30]))
    windows = [
        (doc_id, item_id, *find_best_window(text, item))
        for doc_id, text in rows
        for item_id, item in items
    ]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), radius=32
    ).drop("text_hash")
    assert to_multiset(matches_df) == to_multiset(
        window for window in windows if window[2] >= 0.75
    )


def test_default_radius_reaches_90_percent_recall_on_edited_quotes(spark):
    items = [(n, generate_text(f"item {n}", 20 + n)) for n in range(40)]
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {replace_random_words(items[n % 40][1], n, 1 + n % 3)} {generate_text(-n - 0.5, 9)}",
        )
        for n in range(400)
    ]
    similar_ids = {
        doc_id
        for doc_id, text in rows
        if find_best_window(text, items[doc_id % 40][1])[0] >= 0.75
    }
    matched_ids = {
        row[0]
        for row in collect_rows(
            find_benchmark_matches(
                create_documents_df(spark, rows), create_benchmark_df(spark, items)
            )
        )
    }
    assert (
        matched_ids <= similar_ids and len(matched_ids) >= 0.9 * len(similar_ids) > 100
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_finds_all_edited_quotes_meeting_threshold(spark, threshold):
    # Items and corrupted quotes are synthetic. The last items differ only in their endings.
    items = [(n, generate_text(f"item {n}", 24 + n % 7)) for n in range(14)]
    items += [
        (n, f"{generate_text('template', 22)} {generate_text(f'ending {n}', 4)}")
        for n in range(14, 18)
    ]
    quotes = [
        replace_random_words(items[n % 18][1], n, 1 + n % 5 // 4) for n in range(180)
    ]
    rows = [
        (n, f"{generate_text(n, 4)} {quote} {generate_text(-n - 0.5, 4)}")
        for n, quote in enumerate(quotes)
    ]
    windows = [
        (doc_id, item_id, *find_best_window(text, item))
        for doc_id, text in rows
        for item_id, item in items
    ]
    expected = [window for window in windows if window[2] >= threshold]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        threshold=threshold,
    ).drop("text_hash")
    assert len(expected) > 100
    assert to_multiset(matches_df) == to_multiset(expected)


def test_finds_items_in_scripts_without_spaces(spark):
    items = [
        (1, "哪一条河流经过的国家最多？"),
        (2, "いちばん長いトンネルはどこですか"),
        (3, "แม่น้ำสายใดยาวที่สุด"),
    ]
    rows = [(n, f"老师问{text}没有人知道") for n, text in items] + [
        (4, "老师问哪一座山最高没有人知道")
    ]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "similarity", "first_word")
    ) == to_multiset((n, n, 1.0, 3) for n in (1, 2, 3))


def test_edge_case_documents_and_items(spark):
    short_quote = " ".join(generate_text("odd", 80).split()[10:40])
    long_quote = generate_text("long", 30_000)[5000:9000]
    items = [
        (None, short_quote.upper().replace(" ", ",\n")),
        (1, long_quote),
        (1, long_quote),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    rows = edge_case_rows()
    items = create_benchmark_df(spark, items)
    match_counts = [
        (short_quote in (text or "")) + (long_quote in (text or "")) for _, text in rows
    ]
    docs = create_documents_df(spark, rows)
    expected = [
        (doc_id, n > 0, n, float(n > 0)) for (doc_id, _), n in zip(rows, match_counts)
    ]
    assert to_multiset(flag_contamination(docs, items)) == to_multiset(expected)
    assert to_multiset(drop_contaminated_documents(docs, items)) == to_multiset(
        create_documents_df(spark, [r for r, n in zip(rows, match_counts) if not n])
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        collect_rows(
            flag_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == []
    )
    assert collect_rows(
        flag_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, 0)]


def test_job_flags_documents_containing_benchmark_items(spark, medium_shop):
    items = [
        text.upper() for (text,) in read_sample_rows(medium_shop, "benchmark", ["text"])
    ]
    expected = [
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in read_sample_rows(medium_shop)
    ]
    assert any(flag for _, flag in expected)
    assert to_multiset(
        jobs.benchmark_contamination(spark, medium_shop).select(
            "doc_id", "contaminated"
        )
    ) == to_multiset(expected)
