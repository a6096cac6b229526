"""Convert raw documents to token ids for training: clean, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the source table directory. All stages except the last
preserve their input columns. Handling of null, empty and duplicate rows is defined by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    line_rules,
    repeated_spans,
)
from tillhouse.llm.documents import CorpusScratch, checkpoint_result
from tillhouse.llm.jobs import load_bpe_model
from tillhouse.sources.plain import read_plain_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and noise lines, and drop null, short, repetitive or mostly noisy documents."""
    return _refresh_n_chars(line_rules.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are never grouped."""
    return jaccard_join.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a smaller id, and drop documents that become empty."""
    return _refresh_n_chars(repeated_spans.strip_repeated_spans(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated_documents(
        docs, read_plain_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) per row. Null text has no tokens."""
    return byte_bpe.encode(docs, load_bpe_model())


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared checkpoint directory."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_plain_table(spark, sf_dir, "documents")
    with CorpusScratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return checkpoint_result(last_stage(spark, docs, sf_dir))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
