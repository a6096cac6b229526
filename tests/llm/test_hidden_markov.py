"""Test the HMM language model against brute-force path enumeration, reference counts and held-out texts."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, spark_partition_id

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset, collect_rows, settings
from tillhouse.llm import hidden_markov, jobs, sharded_matrix
from tillhouse.llm.documents import in_fold
from tillhouse.llm.hidden_markov import (
    HiddenMarkovModel,
    expected_counts,
    log10_likelihoods,
    score_documents,
)


@pytest.mark.parametrize("segment_length", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force(monkeypatch, segment_length):
    monkeypatch.setattr(hidden_markov, "_SEGMENT_LENGTH", segment_length)
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]
    counts = HiddenMarkovModel(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        paths = [list(path) for path in product(range(3), repeat=len(symbols))]
        path_probs = [
            model.initial[path[0]]
            * model.moves[path[:-1], path[1:]].prod()
            * model.emits[symbols, path].prod()
            for path in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, posterior in zip(paths, np.array(path_probs) / sum(path_probs)):
            counts.initial[path[0]] += posterior
            np.add.at(counts.emits, (symbols, path), posterior)
            for transition in zip(path, path[1:]):
                counts.moves[transition] += posterior

    packed = np.concatenate(sequences), np.array(
        [len(symbols) for symbols in sequences]
    )
    assert log10_likelihoods(model, *packed) == pytest.approx(np.log10(likelihoods))
    assert np.vstack(expected_counts(model, *packed)) == pytest.approx(
        np.vstack(counts), rel=1e-5
    )


def test_segmenting_long_texts_preserves_results_with_tiny_probabilities(monkeypatch):
    rng = np.random.default_rng(1)
    emissions = 10 ** rng.uniform(-15, 0, (50, 4))
    model = HiddenMarkovModel(
        np.full(4, 0.25),
        np.eye(4) * (1 - 4e-14) + 1e-14,
        emissions / emissions.sum(axis=0),
    )
    lengths = np.array([2049, 7, 20_000, 4096, 1])
    packed = rng.integers(50, size=lengths.sum()), lengths
    likelihoods = log10_likelihoods(model, *packed)
    counts = expected_counts(model, *packed)

    monkeypatch.setattr(hidden_markov, "_SEGMENT_LENGTH", lengths.max())
    assert likelihoods == pytest.approx(log10_likelihoods(model, *packed), rel=1e-12)
    assert np.vstack(counts) == pytest.approx(
        np.vstack(expected_counts(model, *packed)), rel=1e-3, abs=1e-6
    )
    assert [part.sum() for part in counts] == pytest.approx(
        [5, lengths.sum() - 5, lengths.sum()], rel=1e-4
    )


@pytest.mark.parametrize("max_symbols", [1, 50])
def test_counts_and_base_scores_for_edge_case_rows(spark, max_symbols):
    rows = edge_case_rows() + [
        (n, generate_text(n % 20, 30).upper()) for n in range(40)
    ]
    doc_tokens = [[*split_on_whitespace(lower_ascii(text)), None] for _, text in rows]
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens, is_held_out in zip(rows, doc_tokens, held_out_mask):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                round(base_score, 3),
            )
        )

    actual = collect_rows(
        score_documents(
            create_documents_df(spark, rows), in_fold(7, 2), 3, 2, max_symbols
        )
    )
    assert to_multiset((*row[:5], round(row[5], 3)) for row in actual) == to_multiset(
        expected
    )
    assert all(-math.inf < row[6] < 0 for row in actual)
    if max_symbols == 1:
        assert [row[6] for row in actual] == pytest.approx([row[5] for row in actual])


def test_learns_word_order_without_training_on_held_out_texts(spark):
    train = [(n, "a a a a a a a a b b b b b b b b") for n in range(50)]
    held_out = [(100, "a a a a b b b b"), (101, "b a b a b a b a")]

    def compute_scores(rows):
        return dict(
            collect_rows(
                score_documents(
                    create_documents_df(spark, rows), col("doc_id") >= 100
                ).select("doc_id", "score")
            )
        )

    scores = compute_scores(train + held_out)
    assert scores[100] > scores[101] + 1
    assert compute_scores(train + held_out * 50) == pytest.approx(scores, rel=1e-4)


def test_words_outside_top_65_535_distinguish_states(spark):
    filler = [f"w{n}" for n in range(66_000)]
    texts = [
        " ".join(filler[start : start + 50]) for start in range(0, len(filler), 50)
    ] * 6
    texts += [
        f"{f'{word} ' * 15}{word}{n % 20} {f'{word} ' * 15}"
        for word in "ab"
        for n in range(100)
    ]
    pairs = [(word, other) for word in "ab" for other in "ab"]
    held_out = [
        (-1 - n, f"{f'{word} ' * 15}{other}0 {f'{word} ' * 15}")
        for n, (word, other) in enumerate(pairs)
    ]
    scored_df = score_documents(
        create_documents_df(spark, [*enumerate(texts), *held_out]), col("doc_id") < 0
    )
    scores = dict(collect_rows(scored_df.filter("held_out").select("doc_id", "score")))
    assert scores[-1] > scores[-2] + 0.5 and scores[-4] > scores[-3] + 0.5


def test_sharded_single_state_model_matches_unigram_model(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_HEAD_SYMBOLS", 8)
    monkeypatch.setattr(hidden_markov, "_SHARD_SYMBOLS", 40)
    rows = list(enumerate(generate_text(n, 30) for n in range(9) for _ in range(3 + n)))
    rows += [(-1, f"{generate_text(3, 30)} unseen {generate_text(8, 9)}"), (-2, None)]
    actual = collect_rows(
        score_documents(
            create_documents_df(spark, rows), col("doc_id") < 0, states=1, iterations=1
        )
    )
    assert len(actual) == len(rows)
    assert [row[6] for row in actual] == pytest.approx([row[5] for row in actual])


def test_large_corpus_is_never_shuffled_in_a_single_step(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_HEAD_SYMBOLS", 8)
    monkeypatch.setattr(hidden_markov, "_SHARD_SYMBOLS", 40)
    docs = create_documents_df(
        spark, list(enumerate(generate_text(n % 20, 30) for n in range(120)))
    ).repartition(12, "doc_id")

    def compute_scores():
        return sorted(
            collect_rows(score_documents(docs, in_fold(7, 2), states=3, iterations=2))
        )

    unbatched_scores = compute_scores()
    blocks_per_step = []
    with_emissions = hidden_markov._with_emissions

    def with_emissions_spy(corpus, *args):
        blocks_per_step.append(corpus.blocks.count())
        return with_emissions(corpus, *args)

    monkeypatch.setattr(hidden_markov, "_BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(hidden_markov, "_with_emissions", with_emissions_spy)
    batched_scores = compute_scores()
    assert sum(blocks_per_step) == 3 * 12 and max(blocks_per_step) <= 9
    assert [row[:6] for row in batched_scores] == [row[:6] for row in unbatched_scores]
    assert [row[6] for row in batched_scores] == pytest.approx(
        [row[6] for row in unbatched_scores]
    )


def test_each_emission_is_fetched_and_returned_once_per_task(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_HEAD_SYMBOLS", 2)
    docs = create_documents_df(
        spark, [(n, " ".join(f"w{word}" for word in range(100))) for n in range(20)]
    ).coalesce(1)
    counts_per_task = []
    returned_counts = []
    with_emissions = hidden_markov._with_emissions
    map_in_arrow = type(docs).mapInArrow
    emission_count = F.sum(array_size("slots"))

    def with_emissions_spy(*args):
        df = with_emissions(*args)
        by_task = df.withColumn("task", spark_partition_id()).groupBy("task")
        counts_per_task.append(
            sorted(
                collect_rows(by_task.agg(count("symbols"), emission_count).drop("task"))
            )
        )
        return df

    def map_in_arrow_spy(df, func, schema):
        mapped_df = map_in_arrow(df, func, schema)
        if schema == sharded_matrix.UPDATE_SCHEMA:
            returned_counts.append(
                mapped_df.filter("shard >= 0").agg(emission_count).first()[0]
            )
        return mapped_df

    monkeypatch.setattr(hidden_markov, "_with_emissions", with_emissions_spy)
    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        score_documents(docs, lit(False), states=2, iterations=1)
    assert returned_counts == [3 * 100]
    assert counts_per_task == [[(4, 100), (8, 100), (8, 100)]] * 2


def test_full_and_nearly_empty_groups_are_balanced_across_batches(spark, monkeypatch):
    docs = spark.range(0, 54, numPartitions=6).select(
        col("id").alias("doc_id"), lit("a b").alias("text")
    )
    blocks_per_task = []
    with_emissions = hidden_markov._with_emissions

    def with_emissions_spy(*args):
        df = with_emissions(*args)
        task_counts_df = (
            df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count("symbols"))
        )
        blocks_per_task.append(
            sorted(n_blocks for _, n_blocks in collect_rows(task_counts_df))
        )
        return df

    monkeypatch.setattr(hidden_markov, "_with_emissions", with_emissions_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        score_documents(docs, lit(False), iterations=0)
    assert blocks_per_task == [[1, 1, 1, 8, 8, 8]] * 2


def test_edge_case_scores_are_independent_of_arrow_batch_size(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "_HEAD_SYMBOLS", 8)
    monkeypatch.setattr(hidden_markov, "_SHARD_SYMBOLS", 40)
    rows = edge_case_rows() + [
        (n % 50, f"{generate_text(n % 20, 30)} once{n}") for n in range(120)
    ]
    rows += (
        [(None, None)] * 32
        + [(-n, f"unseen{n}") for n in range(1, 33)]
        + [(-99, f"{generate_text(3, 30)} unseen")]
    )
    docs = create_documents_df(spark, rows).coalesce(1)

    def compute_scores():
        scored_rows = collect_rows(
            score_documents(docs, col("doc_id") < 0, states=3, iterations=2)
        )
        return sorted(scored_rows, key=lambda row: (str(row[:6]), row[6]))

    unbatched_scores = compute_scores()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        batched_scores = compute_scores()
    assert [row[:6] for row in batched_scores] == [row[:6] for row in unbatched_scores]
    assert [row[6] for row in batched_scores] == pytest.approx(
        [row[6] for row in unbatched_scores]
    )


def test_outperforms_unigram_model_on_held_out_documents(spark, medium_shop):
    scored_df = jobs.hidden_markov_scores(spark, medium_shop).filter("held_out")
    assert (
        scored_df.agg(
            F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.25
    )


def test_empty_training_set(spark):
    assert (
        collect_rows(
            score_documents(create_documents_df(spark, []), lit(False), iterations=1)
        )
        == []
    )
    held_out_only_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True), iterations=1
    )
    assert to_multiset(held_out_only_df) == to_multiset([(1, True, 3, 0, 0, 0.0, 0.0)])
