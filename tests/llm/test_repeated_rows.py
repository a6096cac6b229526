"""Test that duplicate rows (same id and text) are processed only once, so they don't cause task skew."""

from collections import Counter

import pytest

from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df, collect_rows
from tillhouse.llm import decontamination, jaccard_join, repeated_spans

TEXT = generate_text("popular", 60)
OTHER = generate_text("other", 60)
DUPLICATE_COUNTS = {(1, TEXT): 1, (2, TEXT): 300, (2, OTHER): 2, (None, TEXT): 200}


@pytest.fixture
def docs(spark):
    return create_documents_df(spark, list(Counter(DUPLICATE_COUNTS).elements()))


def spy_on_input_counts(monkeypatch, module, func_name):
    input_counts = []
    original_func = getattr(module, func_name)

    def spy(texts, *args):
        input_counts.append(texts.count())
        return original_func(texts, *args)

    monkeypatch.setattr(module, func_name, spy)
    return input_counts


def test_jaccard_join_processes_duplicate_rows_once(docs, monkeypatch):
    input_counts = spy_on_input_counts(monkeypatch, jaccard_join, "find_shared_keys")
    result_df = jaccard_join.near_duplicate_groups(docs).select(
        "doc_id", "component_id"
    )
    assert Counter(collect_rows(result_df)) == {
        (1, 1): 1,
        (2, 1): 300,
        (2, 2): 2,
        (None, 1): 200,
    }
    assert input_counts == [4]


def test_span_removal_processes_duplicate_rows_once(docs, monkeypatch):
    input_counts = spy_on_input_counts(monkeypatch, repeated_spans, "find_shared_keys")
    result_df = repeated_spans.remove_repeats(docs).selectExpr("doc_id", "string(kept)")
    assert Counter(collect_rows(result_df)) == {
        (1, TEXT): 1,
        (2, ""): 300,
        (2, OTHER): 2,
        (None, TEXT): 200,
    }
    assert input_counts == [3]


def test_decontamination_processes_duplicate_rows_once(spark, docs, monkeypatch):
    input_counts = spy_on_input_counts(
        monkeypatch, decontamination, "_promising_starts"
    )
    benchmark_df = create_df(spark, [(7, TEXT)], "item_id long, text string")
    result_df = decontamination.flag_contamination(docs, benchmark_df).select(
        "doc_id", "n_items"
    )
    assert Counter(collect_rows(result_df)) == {
        (1, 1): 1,
        (2, 1): 300,
        (2, 0): 2,
        (None, 1): 200,
    }
    assert input_counts == [4]
