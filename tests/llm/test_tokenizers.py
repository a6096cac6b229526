"""Test byte-level BPE against tiktoken, and token counts against a reference Viterbi implementation."""

import os
import random
import re
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import create_documents_df, edge_case_rows, read_sample_rows
from tests.support import to_multiset, collect_rows
from tillhouse.llm import byte_bpe, jobs
from tillhouse.llm.token_counts import (
    FALLBACK_PENALTY,
    SCORE_UNIT,
    count_tokens,
    read_unigram_scores,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE)
    )


@pytest.fixture(scope="module")
def pieces_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES_FILE)


def generate_random_texts():
    rng = random.Random(0)
    fragments = [
        *"aAsé'1٣² \n\r\t\x1c\x85\u00a0\u2003.,<>漢🙂\u0301Ā▁",
        "'ll",
        "  ",
        "the",
        "<unk>",
        "======",
    ]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, small_shop, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_PRE_TOKENS", 100)
    monkeypatch.setattr(byte_bpe, "_CHUNK_BYTES", 20_000)
    vocab_rows = [
        (rank, token.decode(errors="ignore")) for token, rank in ranks.items()
    ]
    rows = (
        edge_case_rows()
        + generate_random_texts()
        + read_sample_rows(small_shop)
        + vocab_rows
    )
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_encoder.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids),
                (text or "").encode(),
            )
        )

    model = byte_bpe.build_sentencepiece_model(ranks)
    docs_df = create_documents_df(spark, rows)
    assert to_multiset(byte_bpe.encode(docs_df, model, round_trip=True)) == to_multiset(
        expected
    )
    assert to_multiset(
        byte_bpe.decode(byte_bpe.encode(docs_df, model), model)
    ) == to_multiset(row[::3] for row in expected)


def test_new_unicode_letters_and_digits_match_tiktoken(spark, ranks):
    unassigned_chars = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    rows = [
        (ord(char), f"a{char}'s 1{char}'d")
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned_chars)
    ]
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows),
        byte_bpe.build_sentencepiece_model(ranks),
        round_trip=True,
    )
    actual = {
        doc_id: (list(struct.unpack(f"<{n}I", ids)), decoded)
        for doc_id, n, ids, decoded in collect_rows(encoded_df)
    }
    assert [
        doc_id
        for doc_id, text in rows
        if actual[doc_id] != (reference_encoder.encode_ordinary(text), text.encode())
    ] == []


def test_cache_stays_bounded_with_long_pre_tokens(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_IDS", 5000)
    codec = byte_bpe._Codec(
        byte_bpe.build_sentencepiece_model(ranks), byte_bpe.SPLIT_PATTERN
    )
    rng = random.Random(0)
    for _ in range(50):
        text = "".join(rng.choices("ACGT", k=4000))
        assert codec.decode(codec.encode(pa.array([text]))).to_pylist() == [
            text.encode()
        ]
    assert len(codec._known) - len(codec._whole) <= 4


def test_invalid_utf8_bytes_are_replaced(spark, ranks):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    encoded_df = byte_bpe.encode(
        docs_df, byte_bpe.build_sentencepiece_model(ranks), round_trip=True
    )
    assert collect_rows(encoded_df.select("decoded")) == [("a\ufffdb".encode(),)]


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark):
    model = byte_bpe.build_sentencepiece_model(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    assert to_multiset(
        byte_bpe.encode(
            create_documents_df(spark, [(1, "abc"), (2, "abcd")]), model
        ).drop("ids")
    ) == to_multiset([(1, 1), (2, 4)])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.build_sentencepiece_model({b"a": 0})


def reference_viterbi(rows, scores):
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    scores = {bytes([byte]): fallback_score for byte in range(256)} | scores
    costs = {piece: round(-score / SCORE_UNIT) for piece, score in scores.items()}
    max_piece_len = max(map(len, scores))
    for doc_id, text in rows:
        words = re.findall(rb" +[^ ]*", f" {text}".encode()) if text else []
        cost = 0
        count = 0
        for word in words:
            best = [(0, 0)]
            for end in range(1, len(word) + 1):
                starts = [
                    start
                    for start in range(max(end - max_piece_len, 0), end)
                    if word[start:end] in costs
                ]
                best.append(
                    min(
                        (best[start][0] + costs[word[start:end]], best[start][1] + 1)
                        for start in starts
                    )
                )
            cost = cost + best[-1][0]
            count = count + best[-1][1]
        yield doc_id, count, -cost * SCORE_UNIT


def test_token_counts_match_per_word_viterbi(spark, small_shop, pieces_file):
    rows = edge_case_rows() + generate_random_texts() + read_sample_rows(small_shop)
    scores = read_unigram_scores(pieces_file)
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), scores)
    ) == to_multiset(reference_viterbi(rows, scores))


def test_uses_most_probable_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    scores = {b"a": -1.0, b"b": -1.0, b"c": -1.0, b"ab": -2.0, b"abc": -9.0}
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "ab"), (2, "abc"), (3, "é")]),
        scores,
        space_in_front=False,
    )
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1, -2.0), (2, 2, -3.0), (3, 2, -38.0)]
    )


def test_token_counts_approximate_source_sentencepiece_model(
    spark, small_shop, pieces_file
):
    rows = read_sample_rows(small_shop)
    reference_ids = sentencepiece.SentencePieceProcessor(model_file=pieces_file).encode(
        [text for _, text in rows]
    )
    total_tokens = (
        jobs.unigram_token_counts(spark, small_shop).agg(F.sum("n_tokens")).first()[0]
    )
    assert total_tokens == pytest.approx(sum(map(len, reference_ids)), rel=0.05)


def test_handles_empty_input_and_null_text(spark, ranks):
    assert (
        collect_rows(
            byte_bpe.encode(
                create_documents_df(spark, []),
                byte_bpe.build_sentencepiece_model(ranks),
            )
        )
        == []
    )
    assert collect_rows(count_tokens(create_documents_df(spark, []), {})) == []
    assert collect_rows(count_tokens(create_documents_df(spark, [(1, None)]), {})) == [
        (1, 0, 0.0)
    ]
