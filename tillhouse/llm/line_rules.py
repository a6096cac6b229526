"""Clean documents line by line, and reject those that lose too much by it. One pass, and nothing is shuffled.

A line fails the first of these rules that applies to it:

- *navigation*: it is a menu or a breadcrumb trail, with a separator for every few words;
- *boilerplate*: it is short and has a stock phrase of cookie, login or licence notices, or it repeats an earlier line;
- *punctuation*: no sentence ends in it, or it is strewn with runs of symbols.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillhouse.llm import arrays
from tillhouse.llm.documents import unique_column_name, text_or_empty

# Stock phrases of notices that web pages carry beside their content.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "powered by",
    "privacy policy",
    "released under the",
    "sign in to",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SEPARATOR_PATTERN = r"[|»›·•]| [>/] "
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_SYMBOL_RUN_PATTERN = r"[!?#*$%&<>=~^_]{2,}"
_SYMBOLS = b"#*$%&|<>"
_RULES = ("navigation", "boilerplate", "punctuation")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FAILURE_COLUMNS = tuple(f"n_{rule}_lines" for rule in _RULES)


@dataclass(frozen=True)
class LineRules:
    """The limits of the rules."""

    # A document fails outright with fewer words, or with a greater share of them in repeated three-word windows.
    min_words: int = 50
    max_repeated_share: float = 0.5
    # It is also rejected if failing lines hold a greater share of its characters.
    max_lost_share: float = 0.5
    # A line is navigation if it has a separator for at most so many words, separators included.
    words_per_separator: int = 4
    # Its punctuation is noise if it has a run of symbols for at most so many words.
    words_per_symbol_run: int = 3
    # A phrase only makes a line boilerplate if the line has at most so many words.
    max_notice_words: int = 20
    phrases: Sequence[str] = BOILERPLATE_PHRASES


def evaluate_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """For each row its ``doc_id``, figures of the whole text, the verdict ``kept``, and the ``cleaned`` text.

    The figures are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in three-word windows that occur twice). ``base_failed`` says that the text is
    too short or too repetitive as it came. ``lost_share`` and a count of lines for each rule say what was removed.

    A null text is empty, and an empty text is rejected as too short. Lines without words fail no rule. Bytes that
    aren't UTF-8 become the replacement character. Each row is judged by itself, whatever its id. Other columns are
    ignored.
    """
    return docs.select("doc_id", _evaluation_column(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns and the cleaned ``text``."""
    name = unique_column_name(docs, "verdict")
    kept = docs.withColumn(name, _evaluation_column(rules)).filter(col(name)["kept"])
    return kept.withColumn("text", col(name)["cleaned"]).drop(name)


def _evaluation_column(rules: LineRules) -> Column:
    def judged(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_batches(
            [_evaluate_texts(chunk["text"], rules) for chunk in chunks]
        ).to_struct_array()

    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "base_failed boolean, kept boolean, lost_share double",
        *(f"{name} long" for name in _FAILURE_COLUMNS),
        "cleaned string",
    ]
    # Marked so, the function isn't called once for a filter on its result and again for the other columns.
    judge = arrow_udf(judged, ", ".join(fields)).asNondeterministic()
    return judge(make_valid_utf8(text_or_empty()))


def _evaluate_texts(texts: pa.Array, rules: LineRules) -> pa.RecordBatch:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_counts = split.value_lengths().to_numpy()
    words = arrays.split_words(lines)

    def per_text(per_line: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(per_line, line_counts)

    n_words = per_text(words.lengths)
    is_copy = _is_duplicate_line(lines, line_counts) & (words.lengths > 0)
    word_chars = arrays.segment_sums(
        pc.utf8_length(words.distinct).to_numpy()[words.codes], n_words
    )
    data, offsets = arrays.string_buffers(words.distinct)
    symbols = arrays.segment_sums(
        np.isin(data, list(_SYMBOLS), kind="table"), np.diff(offsets)
    )
    n_symbols = arrays.segment_sums(symbols[words.codes], n_words)
    n_repeat_words = arrays.segment_sums(
        _in_repeated_window(words.codes, n_words), n_words
    )
    base_failed = (n_words < rules.min_words) | (
        n_repeat_words > rules.max_repeated_share * n_words
    )

    failed, failures = np.zeros(len(lines), bool), []
    for fails in _rule_failures(lines, words.lengths, is_copy, rules):
        first_failure = fails & (words.lengths > 0) & ~failed
        failures.append(per_text(first_failure))
        failed |= first_failure
    characters = pc.utf8_length(lines).to_numpy()
    lost_share = per_text(characters * failed) / np.maximum(per_text(characters), 1)

    return pa.record_batch(
        {
            **dict(
                zip(
                    _COUNT_COLUMNS,
                    (n_words, word_chars, n_symbols, per_text(is_copy), n_repeat_words),
                )
            ),
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= rules.max_lost_share),
            "lost_share": lost_share,
            **dict(zip(_FAILURE_COLUMNS, failures)),
            "cleaned": pc.binary_join(
                arrays.to_list_array(lines.filter(~failed), per_text(~failed)), "\n"
            ),
        }
    )


def _rule_failures(
    lines: pa.Array, n_words: np.ndarray, is_copy: np.ndarray, rules: LineRules
) -> Iterator[np.ndarray]:
    """For each of ``_RULES``, which lines fail it."""

    def has(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    def count(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    yield count(_SEPARATOR_PATTERN) * rules.words_per_separator >= n_words
    is_notice = (
        has("(?i)" + "|".join(map(re.escape, rules.phrases)))
        if rules.phrases
        else False
    )
    yield is_copy | (is_notice & (n_words <= rules.max_notice_words))
    yield ~has(_SENTENCE_END_PATTERN) | (
        count(_SYMBOL_RUN_PATTERN) * rules.words_per_symbol_run >= n_words
    )


def _is_duplicate_line(lines: pa.Array, line_counts: np.ndarray) -> np.ndarray:
    keys = (
        arrays.segment_ids(line_counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    repeats = np.ones(len(lines), bool)
    repeats[np.unique(keys, return_index=True)[1]] = False
    return repeats


def _in_repeated_window(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of three that its text has at least twice."""
    texts = arrays.segment_ids(n_words)
    codes = codes.astype(np.int64)
    starts = np.flatnonzero(texts[:-2] == texts[2:])
    # A window can only repeat if its first word, and then its first two, do. Each step renumbers what is left.
    groups = texts[starts]
    for step in range(3):
        longer = groups * len(codes) + codes[starts + step]
        _, groups, sizes = np.unique(longer, return_inverse=True, return_counts=True)
        repeated = sizes[groups] > 1
        starts = starts[repeated]
        groups = groups[repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered
