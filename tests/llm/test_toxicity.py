"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tests.support import to_multiset, create_df, collect_rows
from tillhouse.llm import jobs, toxicity


def train_model(spark, rows, labels, **options):
    return toxicity.train(
        create_documents_df(spark, rows),
        create_df(spark, labels, "doc_id long, toxic int"),
        **options,
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            collect_rows(
                toxicity.score(
                    create_documents_df(spark, list(enumerate(texts))), model
                )
            )
        )
    ]


def biased_examples():
    """Return synthetic documents and labels in which one identity term appears only in toxic examples."""
    insults = ["idiots", "vermin", "liars", "fools"]
    toxic_texts = [
        f"Those gay people are {insults[n % 4]}. {generate_text(n, 3)}"
        for n in range(120)
    ]
    neutral_texts = [
        f"Those {['tall', 'straight'][n % 2]} people are here. {generate_text(n, 3)}"
        for n in range(300)
    ]
    return list(enumerate(toxic_texts + neutral_texts)), [
        (n, int(n < 120)) for n in range(420)
    ]


def test_counterfactual_pairing_prevents_flagging_neutral_mentions(spark):
    texts = [
        "My gay friend cooks.",
        "My straight friend cooks.",
        "You VERMIN!",
        f"{generate_text(0, 20_000)} gay fools",
    ]
    baseline_scores = score_texts(
        spark, train_model(spark, *biased_examples(), pairing_weight=0), texts
    )
    paired_scores = score_texts(spark, train_model(spark, *biased_examples()), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        abs(paired_scores[0] - paired_scores[1]) < 0.01
        and max(paired_scores[:2]) < 0.1
        and min(paired_scores[2:]) > 0.5
    )


def test_swaps_whole_word_identity_terms_within_category():
    swap_terms = toxicity.make_identity_swapper(toxicity.IDENTITY_TERMS)
    assert (
        swap_terms("She met the men; he manages.") == "he met the women; she manages."
    )
    assert toxicity.make_identity_swapper([])("as it is") == "as it is"


def test_invalid_labels_and_duplicate_rows_do_not_affect_model(spark):
    rows, labels = biased_examples()
    model = train_model(spark, rows, labels)
    noisy_labels = [*labels[:9], (3, 0), (None, 1), (1004, None), (777, 1)]
    noisy_model = train_model(
        spark, rows + rows[:50] + edge_case_rows(), labels + noisy_labels
    )
    assert np.array_equal(model.cues, noisy_model.cues) and np.allclose(
        model.weights, noisy_model.weights
    )
    scored_rows = collect_rows(
        toxicity.score(create_documents_df(spark, edge_case_rows()), model)
    )
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 < score < 0.5 for _, score in scored_rows)


def test_training_deduplicates_by_doc_id(spark):
    rows, labels = biased_examples()
    model = train_model(spark, rows, labels)
    duplicate_id_model = train_model(
        spark,
        rows + [(0, f"A lovely day. {generate_text(n, 3)}") for n in range(1000)],
        labels,
    )
    assert np.array_equal(model.cues, duplicate_id_model.cues) and np.allclose(
        model.weights, duplicate_id_model.weights
    )


def test_handles_insufficient_training_data(spark):
    assert (
        collect_rows(
            toxicity.score(create_documents_df(spark, []), train_model(spark, [], []))
        )
        == []
    )
    for labels in ([], [(1, 0)], [(1, 0), (2, 1), (3, 0)]):
        null_score, text_score = score_texts(
            spark,
            train_model(spark, [(1, None), (2, "bad"), (3, "")], labels),
            [None, "bad"],
        )
        assert null_score == text_score < 0.5


def test_precision_and_recall_on_held_out_documents(spark, large_shop):
    scored_df = jobs.toxicity_scores(spark, large_shop).filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{large_shop}/labels.parquet"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.8
    )
