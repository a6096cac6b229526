"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset, collect_rows
from tillhouse.llm import jaccard_join, shared_keys
from tillhouse.llm.jaccard_join import (
    near_duplicate_groups,
    find_similar_pairs,
    remove_near_duplicates,
)


def build_shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, threshold):
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if (
            x
            and y
            and (similarity := Fraction(len(x & y), len(x | y)))
            >= Fraction(str(threshold))
        ):
            yield i, j, float(similarity)


def assert_matches_brute_force(spark, rows, width=5, threshold=0.75):
    shingle_sets, labels = [build_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j, _ in links(shingle_sets, threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    expected = [
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), width, threshold
    )
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)


def generate_overlapping_rows(seed):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 11))))
        for n in range(250)
    ]


def test_edge_case_rows_transitive_chain_and_threshold_boundary(spark):
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("border", 12).split()
    chain_rows = [
        (100 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(25)
    ]
    # Sharing 6 of 8 shingles meets the threshold; 4 of 6 does not.
    boundary_rows = [
        (200, " ".join(boundary_words)),
        (201, " ".join(boundary_words[:10])),
        (202, " ".join(boundary_words[:8])),
    ]
    assert_matches_brute_force(spark, edge_case_rows() + chain_rows + boundary_rows)


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_small_vocabulary_with_small_tiles(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 7)
    monkeypatch.setattr(shared_keys, "HOT_DOCUMENTS", 70)
    assert_matches_brute_force(
        spark, generate_overlapping_rows(threshold), 1, threshold
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_overlapping_rows(3)
    shingle_sets = [build_shingles(text, 1) for _, text in rows]
    result = find_similar_pairs(create_documents_df(spark, rows), 1, 0.6)
    representatives = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert to_multiset(
        result.members.select("doc_id", "representative")
    ) == to_multiset(enumerate(representatives))
    assert to_multiset(result.links) == to_multiset(
        link
        for link in links(shingle_sets, 0.6)
        if link[0] in representatives and link[1] in representatives
    )


def test_large_group_avoids_all_pairs_and_duplicate_comparisons(spark, monkeypatch):
    candidate_pairs = []
    verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        candidate_pairs.extend(collect_rows(pairs))
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    text = generate_text("popular", 150)
    groups_df = near_duplicate_groups(
        create_documents_df(
            spark, [(n, replace_random_words(text, n, n % 3)) for n in range(1500)]
        )
    )
    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 3000


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [
        (1, text),
        (5, other_text),
        (6, None),
        (7, ""),
        (None, generate_text(3, 20)),
    ]
    docs = create_documents_df(
        spark,
        [
            *expected,
            (1, text),
            (2, replace_random_words(text, 0, 1)),
            (None, other_text),
        ],
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and to_multiset(
        deduplicated_df
    ) == to_multiset(create_documents_df(spark, expected))
