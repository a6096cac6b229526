"""End-to-end tests for the jobs and the corpus pipeline."""

import struct

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df, collect_rows, run_sql
from tillhouse.cli import main
from tillhouse.jobs import load_reference_sql
from tillhouse.llm import byte_bpe, jobs

BENCHMARK_ITEM = generate_text("item", 30)


def write_corpus(spark, output_dir, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS.values() if load_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, small_shop, job):
    actual = job(spark, small_shop).toArrow()
    expected = run_sql(small_shop, load_reference_sql(job))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_jobs_run_from_cli(spark, small_shop, tmp_path):
    main(
        [
            "feistel_shards",
            small_shop,
            "--shards",
            "2",
            "--output",
            str(tmp_path / "out"),
        ],
        jobs.JOBS,
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).select("shard").distinct()
    ) == to_multiset([(0,), (1,)])


def test_pipeline_applies_every_stage(spark, tmp_path):
    text = generate_text(1, 200)
    passage = generate_text("passage", 60)
    rows = [
        (1, f"Home | News | Contact\n{text}"),
        (2, replace_random_words(text, 2, 2)),
        (3, " | ".join(generate_text(3, 100).split())),
        (4, f"{generate_text(4, 100)} ({passage})"),
        (5, f"{generate_text(5, 100)} [{passage}]"),
        (6, f"{generate_text(6, 100)} {BENCHMARK_ITEM}"),
        (7, None),
    ]
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    expected = [(1, text), rows[3], (5, f"{generate_text(5, 100)} []")]
    assert to_multiset(
        byte_bpe.decode(encoded_df, jobs.load_bpe_model())
    ) == to_multiset((doc_id, text.encode()) for doc_id, text in expected)
    assert all(
        len(ids) == struct.calcsize(f"<{n_tokens}I")
        for _, n_tokens, ids in collect_rows(encoded_df)
    )


def test_filter_stages_preserve_schema_for_edge_case_rows(spark, tmp_path):
    sf_dir = write_corpus(spark, tmp_path, edge_case_rows())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
    assert to_multiset(docs.select("doc_id")) == to_multiset(
        [(-5,), (1005,), (1005,), (1006,), (None,), (2**62,)]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
