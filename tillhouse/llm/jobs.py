"""Jobs that run the corpus operators on a directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from tillhouse.llm import (
    byte_bpe,
    decontamination,
    hidden_markov,
    jaccard_join,
    line_rules,
    repeated_spans,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from tillhouse.llm.documents import in_fold
from tillhouse.sources.plain import read_plain_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def suffix_array_dedup(
    spark: SparkSession, source: str, min_length: int = repeated_spans.MIN_LENGTH
) -> DataFrame:
    """Remove passages found in earlier documents, and return each document's bytes removed and a digest of the rest."""
    deduped_df = repeated_spans.remove_repeats(
        read_plain_table(spark, source, "documents"), min_length
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def hidden_markov_scores(
    spark: SparkSession,
    source: str,
    states: int = hidden_markov.STATES,
    iterations: int = hidden_markov.ITERATIONS,
) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on six of seven folds."""
    return hidden_markov.score_documents(
        read_plain_table(spark, source, "documents"), in_fold(7, 2), states, iterations
    )


def feistel_shards(
    spark: SparkSession, source: str, shards: int = sharding.NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle.

    ``law`` names the balancing criterion, here row count. ``grown_shard`` is null because adding a shard would
    reassign most rows.
    """
    assignments_df = sharding.assign_shards(
        read_plain_table(spark, source, "documents"), shards, seed
    )
    balanced_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", balanced_by, "shard", "slot", grown_shard
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    encoded_df = byte_bpe.encode(
        read_plain_table(spark, source, "documents"),
        load_bpe_model(ranks_file),
        round_trip=True,
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def jaccard_groups(
    spark: SparkSession, source: str, threshold: float = jaccard_join.THRESHOLD
) -> DataFrame:
    """Return each document's near-duplicate group, identified by the smallest id in the group."""
    groups_df = jaccard_join.near_duplicate_groups(
        read_plain_table(spark, source, "documents"), threshold=threshold
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def url_verdicts(
    spark: SparkSession, source: str, max_bad_share: float = 0.5
) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its host's share of spam or clutter."""
    pages = read_plain_table(spark, source, "pages")
    return url_filter.filter_urls(
        pages, url_filter.label_pages_by_content(pages), URL_RULES, max_bad_share
    )


def unigram_token_counts(
    spark: SparkSession, source: str, pieces_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most probable segmentation under a SentencePiece model."""
    scores = token_counts.read_unigram_scores(
        pieces_file or _get_tokenizer_path(PIECES_FILE)
    )
    return token_counts.count_tokens(
        read_plain_table(spark, source, "documents"), scores
    )


def benchmark_contamination(
    spark: SparkSession,
    source: str,
    threshold: float = decontamination.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs, benchmark = (
        read_plain_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark, threshold=threshold)


def toxicity_scores(
    spark: SparkSession, source: str, max_examples: int = toxicity.MAX_TRAINING_EXAMPLES
) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained with one of five folds held out."""
    docs = read_plain_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train(
        docs,
        read_plain_table(spark, source, "labels").filter(~held_out),
        max_examples=max_examples,
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics, and whether it is kept."""
    return line_rules.evaluate_documents(
        read_plain_table(spark, source, "documents")
    ).drop("cleaned")


def load_bpe_model(ranks_file: str | None = None) -> bytes:
    """Build the BPE model from a ranks file, which defaults to ``RANKS_FILE`` in the ``TOKENIZER_DIR`` directory."""
    return byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(ranks_file or _get_tokenizer_path(RANKS_FILE))
    )


def _get_tokenizer_path(name: str) -> str:
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        line_quality,
        toxicity_scores,
        jaccard_groups,
        suffix_array_dedup,
        benchmark_contamination,
        hidden_markov_scores,
        unigram_token_counts,
        byte_bpe_round_trip,
        feistel_shards,
    )
}
