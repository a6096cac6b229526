"""Test that results are unchanged when shuffle outputs are lost while an operator runs."""

from threading import Event, Thread

import pytest

from tests.llm.support import create_documents_df, replace_random_words, generate_text
from tests.support import to_multiset
from tillhouse.llm import buckets, shared_keys
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.repeated_spans import remove_repeats


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeats])
def test_lost_shuffle_outputs_are_recomputed_deterministically(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(shared_keys, "HOT_DOCUMENTS", 20)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(buckets, "FAN_OUT", 4)
    docs = create_documents_df(
        spark,
        [
            (n, replace_random_words(generate_text(n % 9, 80), n, n % 5))
            for n in range(300)
        ],
    )
    expected = to_multiset(operator(docs).drop("spans"))
    done = Event()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_outputs():
        # Simulate executor loss at most three times, since Spark aborts a stage that fails four times.
        for _ in range(3):
            if not done.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        assert to_multiset(operator(docs).drop("spans")) == expected
    finally:
        done.set()
        fault_injector.join()
