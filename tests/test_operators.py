"""Tests that compare each execution strategy of the generic operators against brute-force results."""

from datetime import datetime, timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    collect_rows,
    settings,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.intervals import with_version_as_of
from tillhouse.operators.joins import lookup_join, build_key_range_filter
from tillhouse.operators.pairs import (
    collect_chunks,
    generate_group_pairs,
    with_chunk_counts,
)
from tillhouse.operators.running import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from tillhouse.operators.runs import collapse_runs
from tillhouse.operators.series import replicate_rows
from tillhouse.operators.upsert import find_inserts, upsert

START = datetime(2024, 1, 1)
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Disable auto-broadcast and lower the AQE thresholds so Spark plans kilobytes of data as it would gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_lookup_join_uses_skew_join_between_aggregations(spark):
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    with settings(spark, LARGE_DATA_CONF):
        joined_df = (
            lookup_join(create_skewed_df(spark), lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("value"))
        )
        assert joined_df.toArrow().num_rows == 40_001
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "way", [{}, {"small_batch": 0}, {"small_batch": 0, "hot_key_rows": 20}]
)
def test_upsert(spark, way):
    rng = Random(1)
    schema = "a string, b int, value int"
    keys = (
        [("hot", 0)] * 20
        + [(None, 1)] * 10
        + [(letter, number) for letter in "xyz" for number in range(9)]
    )
    stored = [
        (*rng.choice(keys), rng.choice([None, 1, 5]), number) for number in range(200)
    ]
    changes = {("hot", 0): 3, ("x", 1): None, ("y", 2): 9, ("new", 1): 2, ("x", 99): 7}
    stored_df = create_df(spark, stored, f"{schema}, untouched int")
    changes_df = create_df(
        spark, [(*key, value) for key, value in changes.items()], schema
    )
    inserted = [("new", 1, 2, None), ("x", 99, 7, None)]

    overwritten = [
        (a, b, changes.get((a, b), value), untouched)
        for a, b, value, untouched in stored
    ]
    assert to_multiset(upsert(stored_df, changes_df, ["a", "b"], **way)) == to_multiset(
        overwritten + inserted
    )
    updated_if_newer = [
        (a, b, max(changes.get((a, b)) or 0, value or 0) or None, untouched)
        for a, b, value, untouched in stored
    ]
    assert to_multiset(
        upsert(stored_df, changes_df, ["a", "b"], newer_by=["value"], **way)
    ) == to_multiset(updated_if_newer + inserted)


def test_large_upsert_spreads_hot_key_across_partitions(spark):
    changes_df = spark.range(0, 70_000, 2).select(
        col("id").alias("key"), col("id").alias("other")
    )
    with settings(spark, LARGE_DATA_CONF):
        stored_df = create_skewed_df(spark).withColumn("other", lit(-1))
        merged_df = upsert(
            stored_df, changes_df, ["key"], small_batch=0, hot_key_rows=2000
        )
        partition_stats = (
            merged_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 10_000


def test_small_batch_filters_stored_keys_before_shuffle(spark):
    plan = get_executed_plan(
        find_inserts(create_skewed_df(spark), spark.range(5).toDF("key"), ["key"])
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize("few_times", [0, 10_000])
def test_collapse_runs(spark, few_times):
    rng = Random(2)
    histories = {
        key: [
            (START + timedelta(minutes=m), rng.choice(values))
            for m in sorted(rng.sample(range(600), size))
        ]
        for key, size, values in [
            ("hot", 300, [None, 1, 1, 2]),
            ("calm", 40, [1] * 9 + [2]),
            ("same", 30, [None]),
        ]
    }
    expected = []
    for key, history in histories.items():
        runs = [list(run) for _, run in groupby(history, lambda event: event[1])]
        run_starts = [(None, None), *[run[0] for run in runs], (None, None)]
        expected += [
            (key, *run[0], len(run), *run_starts[i], *run_starts[i + 2])
            for i, run in enumerate(runs)
        ]
    events = [(key, *event) for key, history in histories.items() for event in history]
    result_df = collapse_runs(
        create_df(spark, events, "key string, at timestamp_ntz, value int"),
        ["key"],
        "at",
        ["value"],
        few_times,
    )
    assert to_multiset(
        result_df.select("key", "at", "value", "run_length", "previous.*", "next.*")
    ) == to_multiset(expected)


def test_row_numbers_are_contiguous_across_partitions(spark, scratch):
    df = spark.range(0, 500, 1, 5).filter("id % 7 > 0")
    with settings(spark, MANY_PARTITIONS_CONF):
        ordered = collect_rows(
            with_row_number(df, "number", scratch, [desc("id")]).orderBy("number")
        )
        unordered = collect_rows(with_row_number(df, "number", scratch))
    ids = [number for number in reversed(range(500)) if number % 7]
    assert ordered == list(zip(ids, range(1, len(ids) + 1)))
    assert sorted(number for _, number in unordered) == list(range(1, len(ids) + 1))


def test_running_aggregates_handle_hot_key_spanning_partitions(spark, scratch):
    rng = Random(3)
    rows = [
        (rng.choice("aaaaabcdef"), position, rng.choice([None, *range(-5, 50)]))
        for position in range(300)
    ]
    preceding_values = [
        [v for k, p, v in rows if k == key and p < position and v is not None]
        for key, position, _ in rows
    ]
    df = create_df(spark, rows, "key string, place int, value int")
    with settings(spark, MANY_PARTITIONS_CONF):
        sums = to_multiset(
            with_preceding_sum(df, ["key"], ["place"], scratch, total=col("value"))
        )
        maxima = to_multiset(
            with_preceding_max(df, ["key"], ["place"], scratch, peak=col("value"))
        )
    assert sums == to_multiset(
        (*row, sum(values)) for row, values in zip(rows, preceding_values)
    )
    assert maxima == to_multiset(
        (*row, max(values, default=None)) for row, values in zip(rows, preceding_values)
    )


def test_row_numbers_and_running_totals_are_stable_after_shuffle_output_loss(
    spark, scratch
):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = with_row_number(
            create_skewed_df(spark).distinct(), "number", scratch
        )
        result_df = with_preceding_sum(
            numbered_df, ["key"], ["value"], scratch, total=col("number")
        )
        expected = to_multiset(result_df.collect())
        # Simulate executor loss by unregistering its map outputs, as Spark does.
        spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert to_multiset(result_df.collect()) == expected


@pytest.mark.parametrize("short_history", [0, 12, 1000])
def test_with_version_as_of(spark, short_history):
    rng = Random(4)
    timestamps = [
        datetime(1960, 5, 1),
        *[
            START + timedelta(days=d, microseconds=m)
            for d in range(12)
            for m in (0, 1, -1)
        ],
    ]
    versions = [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            *rng.choices(timestamps, k=2),
            rng.choice([None, 1, 2]),
        )
        for _ in range(60)
    ] + [("hot", timestamps[9], None, 7), ("a", timestamps[20], None, None)]
    rows = [
        (key, ts)
        for key in ("hot", "hot", "a", "b", "absent", None)
        for ts in [None, *timestamps]
    ]

    def find_expected_version(key, ts):
        valid_versions = [
            (s, v)
            for k, s, e, v in versions
            if key and ts and k == key and s <= ts and (not e or e > ts)
        ]
        return max(
            valid_versions,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    versions_df = create_df(
        spark,
        versions,
        "key string, start_date timestamp_ntz, end_date timestamp_ntz, value int",
    )
    result_df = with_version_as_of(
        create_df(spark, rows, "key string, at timestamp_ntz"),
        versions_df,
        "key",
        "at",
        short_history,
    )
    actual_df = result_df.select("key", "at", "version.start_date", "version.value")
    assert to_multiset(actual_df) == to_multiset(
        (*row, *find_expected_version(*row)) for row in rows
    )


def test_large_group_pairs_are_generated_in_small_chunks(spark):
    members = {"large": range(60), "small": range(3), "single": range(1)}
    df = create_df(
        spark,
        [(name, n) for name, group in members.items() for n in [*group, 0]],
        "name string, n int",
    )
    chunks_df = collect_chunks(
        with_chunk_counts(df, ["name"], chunk_size=5), ["name"], "n"
    )
    assert chunks_df.agg(F.max(F.size("members"))).first()[0] < 15
    expected = [
        (name, *pair)
        for name, group in members.items()
        for pair in combinations(group, 2)
    ]
    assert to_multiset(
        generate_group_pairs(chunks_df, ["name"]).select("name", "member", "other")
    ) == to_multiset(expected)


def test_replicate_rows(spark):
    replicated_df = replicate_rows(
        create_df(spark, [(0,), (2,), (25_000,)], "copies bigint"), "copies", "number"
    )
    assert to_multiset(replicated_df) == to_multiset(
        (count, number) for count in (2, 25_000) for number in range(1, count + 1)
    )


def test_connected_components_on_long_chains_and_star_graphs(spark, scratch):
    shuffled_nodes = Random(5).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(599, n) for n in range(500, 599)],
    ]
    edges_df = create_df(spark, [*edges, *edges[:5], (7000, 7000)], "a int, b int")
    expected = [
        (node, root)
        for root, end in [(0, 100), (500, 600), (1000, 1060)]
        for node in range(root + 1, end)
    ]
    assert to_multiset(connected_components(edges_df, scratch)) == to_multiset(expected)


def test_key_range_filter_prunes_history_despite_sparse_old_keys(spark):
    stored_df = spark.range(1_000_000).select(
        format_string("SO%07d", "id").alias("order_id"), "id"
    )
    batch_df = stored_df.filter(
        (col("id") >= 995_000) | (col("id") % 50_000 == 7)
    ).drop("id")
    assert to_multiset(
        stored_df.filter(build_key_range_filter(batch_df)).drop("id")
    ) == to_multiset(batch_df)


@pytest.mark.parametrize("gaps", [0, 3, 1000])
def test_key_range_filter_covers_every_key(spark, gaps):
    rng = Random(gaps)
    edge_case_keys = [None, "", "nan", "9" * 400, "9" * 401, "é", "\uffff", "🙂"]
    keys = edge_case_keys + [
        "".join(rng.choices("019aZ-", k=rng.randrange(12))) for _ in range(300)
    ]
    for key_subset in (keys, edge_case_keys, [None], []):
        df = create_df(spark, [(key,) for key in key_subset], "key string")
        assert to_multiset(
            df.filter(build_key_range_filter(df, gaps=gaps))
        ) == to_multiset(df)
