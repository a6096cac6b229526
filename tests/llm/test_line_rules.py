"""Test line-level cleaning against reference metrics, worked examples and quality labels."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import to_multiset, get_executed_plan, collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.line_rules import clean_documents, evaluate_documents


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference(spark, small_shop):
    rng = random.Random(0)
    parts = ["a ", "A ", "b\n", "é\t", "\n", " \n", "#|<", "\r\n"]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(300)]
    passage = generate_text("half", 13)
    rows += [
        (1, f"{passage} {generate_text(1, 26)} {passage}"),
        (2, f"{passage} {generate_text(1, 25)} {passage}"),
        (3, generate_text(1, 49)),
    ]
    rows += edge_case_rows() + read_sample_rows(small_shop)
    actual = collect_rows(evaluate_documents(create_documents_df(spark, rows)))
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert not any(row[6] and row[7] for row in actual)


def test_removes_failing_lines_and_drops_mostly_noisy_documents(spark):
    body = f'{generate_text(1, 9)}\n\nHe said "the privacy policy | is fine." {generate_text(2, 80)} and then\n你好。'
    noise = [
        "Home | News | Contact",
        "Shop > Shoes > Red",
        "This site uses cookies.",
        "Read more",
        "WIN!! BIG!! now.",
    ]
    menu = " | ".join(split_on_whitespace(generate_text(3, 90)))
    rows = [
        (1, "\n".join([*noise[:2], body, *noise[2:], generate_text(1, 9)])),
        (2, f"{body}\n{menu}"),
        (3, None),
    ]
    docs = create_documents_df(spark, rows)
    failure_cols = [
        f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    ]
    counts_df = evaluate_documents(docs).select("doc_id", "kept", *failure_cols)
    assert to_multiset(counts_df) == to_multiset(
        [(1, True, 2, 2, 2), (2, False, 1, 0, 0), (3, False, 0, 0, 0)]
    )
    cleaned_df = clean_documents(docs)
    assert get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert cleaned_df.columns == docs.columns and to_multiset(
        cleaned_df
    ) == to_multiset(create_documents_df(spark, [(1, body)]))


def test_empty_input_and_null_text(spark):
    assert collect_rows(evaluate_documents(create_documents_df(spark, []))) == []
    assert collect_rows(clean_documents(create_documents_df(spark, [(1, None)]))) == []


def test_filter_decisions_match_quality_labels(spark, large_shop):
    evaluated_df = jobs.line_quality(spark, large_shop).filter("n_words >= 50")
    labeled_df = evaluated_df.join(
        spark.read.parquet(f"{large_shop}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
