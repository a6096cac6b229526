"""Test suffix sorting and repeated span removal against brute-force implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, collect_rows
from tillhouse.llm import buckets, shared_keys
from tillhouse.llm.repeated_spans import remove_repeats, strip_repeated_spans
from tillhouse.llm.suffix_sort import (
    blind_trie_order,
    shares_prefix_with_previous,
    suffix_array,
)


def remove_repeats_brute_force(rows, min_length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            min_id_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length=50):
    actual = collect_rows(remove_repeats(create_documents_df(spark, rows), min_length))
    actual = [
        (*row[:2], tuple((span["start"], span["end"]) for span in row[2]), row[3])
        for row in actual
    ]
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, min_length))


@examples(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 37, b"ab" * 20]), max_size=25),
    st.integers(8, 60),
)
def test_suffixes_are_sorted_within_groups(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes = suffix_array(data, starts, starts // 200, depth)
    windows = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts)
    assert list(zip(suffixes // 200, windows)) == sorted(zip(suffixes // 200, windows))
    assert list(shares_prefix_with_previous(data, suffixes, depth)) == [
        a == b for a, b in zip(windows, [None, *windows])
    ]


@examples(database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**150), min_size=1))
def test_blind_trie_sort_is_stable(strings):
    assert blind_trie_order(strings) == sorted(
        range(len(strings)), key=strings.__getitem__
    )


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, edge_case_rows())


def test_removal_requires_min_length_match_in_single_earlier_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[75:125]),
        (4, f"[{text[:49]}]"),
        (5, f"<{text[:50]}>"),
    ]
    # Document 7 matches the original text of 6, even though part of that is removed. Intra-document repeats are kept.
    rows += [(6, text[150:230]), (7, text[175:230]), (8, text[300:] * 2)]
    actual = {
        doc_id: remaining.decode()
        for doc_id, *_, remaining in collect_rows(
            remove_repeats(create_documents_df(spark, rows))
        )
    }
    assert actual == {**dict(rows), 5: "<>", 6: text[200:230], 7: ""}


@pytest.mark.parametrize("length", [8, 21])
def test_small_alphabet_texts(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("aaaabé", k=rng.randrange(150))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_hot_keys_and_many_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "HOT_DOCUMENTS", 8)
    monkeypatch.setattr(shared_keys, "MAX_HOT_KEYS", 40)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(buckets, "FAN_OUT", 8)
    passage = generate_text("passage", 70)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {replace_random_words(passage, n, n % 3)} {'la ' * (n % 50)}"
            * (1 + n % 2),
        )
        for n in range(240)
    ]
    assert_matches_brute_force(spark, rows + rows[:9])


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_stripping_preserves_columns_and_utf8_character_boundaries(spark):
    shared_span = "0123456789" * 6
    rows = [
        (1, f"é{shared_span}é"),
        (2, f"a©{shared_span}èb"),
        (3, shared_span),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows)
    stripped_df = strip_repeated_spans(docs)
    assert stripped_df.columns == docs.columns
    assert to_multiset(stripped_df) == to_multiset(
        create_documents_df(spark, [rows[0], (2, "ab"), *rows[3:]])
    )
