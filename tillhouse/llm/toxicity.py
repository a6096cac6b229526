"""A toxicity classifier that reduces identity bias with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names a group, so a standard classifier learns to flag neutral mentions of that group too. To counter
this, each labelled text containing identity terms is paired with a copy in which they are swapped for other terms from
the same category, and any difference between the two logits is penalised.

The model is a logistic regression whose features (``cues``) are words and word prefixes that are significantly and
several times more frequent in toxic texts. Weights are non-negative, so surrounding benign text can't mask an insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches
from tillhouse.llm.documents import CorpusScratch, select_utf8_texts

# Terms that name a group of people. Each entry is a category of terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    "woman man",
    "women men",
    "girl boy",
    "girls boys",
    "female male",
    "she he",
    "gay straight lesbian bisexual queer transgender homosexual heterosexual",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "black white asian hispanic african european arab indian chinese mexican american",
    "immigrants refugees foreigners citizens",
    "deaf blind disabled autistic elderly",
)
MAX_TRAINING_EXAMPLES = 30_000
MAX_FEATURES = 1 << 14

_PREFIX_LENGTHS = (4, 5, 6, 7)
# Critical value of the G statistic at a significance level of 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
# Minimum effect size. In large samples, small differences in text length or language make common words significant.
_MIN_LOG_RATIO = 1.0
_L1_PENALTY = 0.1
_TRAINING_STEPS = 400


class ToxicityModel(NamedTuple):
    """Logistic regression parameters: feature hashes (``cues``), their ``weights`` and the ``intercept``."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_examples: int = MAX_TRAINING_EXAMPLES,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash. ``pairing_weight`` scales the penalty on the squared
    logit difference of each counterfactual pair; 0 disables pairing.

    Null ids and null labels are dropped, and an id with conflicting labels is treated as toxic. Rows are deduplicated
    by id, keeping the lexicographically greatest text. Null text is treated as empty. With fewer than two classes,
    the model predicts a constant score.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with CorpusScratch(docs.sparkSession) as scratch:
        labelled_docs = select_utf8_texts(docs).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = scratch.save(
            labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        n_toxic, n_harmless = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        intercept = float(np.log((n_toxic + 0.5) / (n_harmless + 1)))
        if not (n_toxic and n_harmless):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), intercept)
        features, log_ratios = _select_features(examples, n_toxic, n_harmless)
        design = _build_design_matrix(
            examples, features, make_identity_swapper(identity_terms)
        )
    return ToxicityModel(features, *_fit(design, log_ratios, intercept, pairing_weight))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic. No shuffle is required.

    Null or empty text is scored with the intercept only. Ids are passed through, and other columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        features, weights, intercept = model_broadcast.value
        for chunk in arrays.iter_chunks(batches):
            indices, counts = _extract_feature_indices(chunk["text"], features)
            logits = intercept + arrays.segment_sums(weights[indices], counts)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": _sigmoid(logits)}
            )

    return select_utf8_texts(docs).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def make_identity_swapper(identity_terms: Sequence[str]) -> Callable[[str], str]:
    """Return a function that swaps each identity term for another in its category, chosen by a hash of the text."""
    categories = [category.lower().split() for category in identity_terms]
    swaps = {
        term: [alt for alt in terms if alt != term]
        for terms in categories
        if len(terms) > 1
        for term in terms
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, swaps)) or '(?!)'})\b")

    def swap_terms(text: str) -> str:
        text_hash = zlib.crc32(text.encode())
        return pattern.sub(
            lambda match: swaps[match[0]][text_hash % len(swaps[match[0]])],
            text.lower(),
        )

    return swap_terms


def _hash_features(texts: pa.Array) -> tuple[arrays.TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and, per distinct word, hashes of its lowercase alphanumeric form and its prefixes."""
    words = arrays.split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN]+", ""
    )
    columns = [arrays.hash_strings(normalized)]
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        columns.append(
            (arrays.hash_strings(prefixes.dictionary) + np.uint64(length))[
                prefixes.indices.to_numpy()
            ]
        )
    return words, np.stack(columns, axis=1).view(np.int64)


def _extract_feature_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, along with the count per text."""
    words, hashes = _hash_features(texts)
    index_lookup = (
        pc.index_in(hashes.ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    indices = index_lookup[words.codes].ravel()
    return arrays.sort_unique_segments(
        indices[indices >= 0],
        arrays.segment_sums(indices >= 0, words.lengths * hashes.shape[1]),
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_harmless: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by G-test and return their hashes and toxic-to-harmless log frequency ratios."""

    def count_partition_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, limit=arrays.CHUNK_BYTES // 2):
            words, hashes = _hash_features(chunk["text"])
            features, counts = arrays.sort_unique_segments(
                hashes[words.codes].ravel(), words.lengths * hashes.shape[1]
            )
            distinct, codes, total_counts = np.unique(
                features, return_inverse=True, return_counts=True
            )
            is_toxic = np.repeat(chunk["toxic"].to_numpy(zero_copy_only=False), counts)
            toxic_counts = np.bincount(codes[is_toxic], minlength=len(distinct))
            yield pa.record_batch(
                {
                    "cue": distinct,
                    "toxic": toxic_counts,
                    "harmless": total_counts - toxic_counts,
                }
            )

    def g_test_term(observed: Column, class_size: int) -> Column:
        expected = (col("toxic") + col("harmless")) * (
            class_size / (n_toxic + n_harmless)
        )
        return 2 * observed * log(greatest(observed, lit(1)) / expected)

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_partition_features, "cue long, toxic long, harmless long"
    )
    counts = partial_counts.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "harmless")]
    )
    feature_stats = counts.select(
        "cue",
        log(
            (col("toxic") + 0.5) / (col("harmless") + 0.5) * (n_harmless / n_toxic)
        ).alias("log_ratio"),
        (
            g_test_term(col("toxic"), n_toxic)
            + g_test_term(col("harmless"), n_harmless)
        ).alias("g"),
    )
    significant = feature_stats.filter(
        (col("log_ratio") >= _MIN_LOG_RATIO) & (col("g") >= _CHI_SQUARE_THRESHOLD)
    )
    top_features = significant.orderBy(desc("g"), "cue").limit(MAX_FEATURES).toArrow()
    return top_features["cue"].to_numpy(), top_features["log_ratio"].to_numpy()


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray, swap_terms: Callable[[str], str]
) -> pa.Table:
    """Collect each example's label, feature indices (``cues``), and the indices ``lost`` and ``gained`` by the swap."""

    def featurize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            counterfactuals = pa.array(
                map(swap_terms, chunk["text"].to_pylist()), pa.string()
            )
            before = _extract_feature_indices(chunk["text"], features)
            after = _extract_feature_indices(counterfactuals, features)
            columns = {
                "cues": arrays.to_list_array(*before),
                "lost": _feature_difference(before, after),
                "gained": _feature_difference(after, before),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "toxic": chunk["toxic"], **columns}
            )

    schema = "doc_id long, toxic boolean, cues array<int>, lost array<int>, gained array<int>"
    return examples.mapInArrow(featurize_partition, schema).toArrow().sort_by("doc_id")


def _feature_difference(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> pa.Array:
    """Return, for each text, the feature indices that are in ``left`` but not in ``right``."""
    left_keys, right_keys = (
        arrays.segment_ids(counts) * MAX_FEATURES + indices
        for indices, counts in (left, right)
    )
    is_left_only = ~np.isin(left_keys, right_keys, assume_unique=True)
    return arrays.to_list_array(
        left[0][is_left_only], arrays.segment_sums(is_left_only, left[1])
    )


def _fit(
    design: pa.Table, log_ratios: np.ndarray, intercept: float, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing penalty with projected Adam. A feature's log ratio sets its prior's scale."""
    labels = design["toxic"].to_numpy().astype(float)
    columns = ("cues", "lost", "gained")
    row_indices = {
        column: pc.list_parent_indices(design[column]).to_numpy() for column in columns
    }
    feature_indices = {
        column: pc.list_flatten(design[column]).to_numpy().astype(np.int64)
        for column in columns
    }

    def sum_by_example(column: str, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_indices[column], weights[feature_indices[column]], len(labels)
        )

    def sum_by_feature(column: str, example_grads: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices[column], example_grads[row_indices[column]], len(log_ratios)
        )

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        errors = _sigmoid(sum_by_example("cues", weights) + intercept) - labels
        logit_diffs = sum_by_example("lost", weights) - sum_by_example(
            "gained", weights
        )
        pairing_grad = (
            2
            * pairing_weight
            * (
                sum_by_feature("lost", logit_diffs)
                - sum_by_feature("gained", logit_diffs)
            )
        )
        return np.append(
            sum_by_feature("cues", errors)
            + pairing_grad
            + _L1_PENALTY
            + 2 * weights / log_ratios**2,
            errors.sum(),
        )

    parameters = np.append(np.zeros(len(log_ratios)), intercept)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= 0.2 * (1 - step / _TRAINING_STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
