"""Unsupervised customer record linkage (based on Fellegi and Sunter, "A Theory for Record Linkage", 1969).

Customer pairs that share an email or phone are a mixture of true matches and non-matches, such as colleagues with the
same office number. Names of non-matches agree only by chance. The excess name agreement among pairs sharing a contact
therefore determines the mixture proportions, and from those the match probability of a given pair.

The model only needs the number of pairs at each agreement level. These counts are derived from block sizes, so every
pair is counted without being materialized.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    map_from_arrays,
    struct,
    substring,
    substring_index,
    when,
)

from tillhouse.functions.contacts import (
    comparable_email,
    comparable_name,
    comparable_phone,
)
from tillhouse.matching.clusters import explode_contacts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.staged import has_key
from tillhouse.schema import CUSTOMER, LOAD_TIME
from tillhouse.session import run_concurrently
from tillhouse.sources.plain import create_literal_df
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import Warehouse, open_target

MATCHES_TABLE = "customer_matches"
SURVIVORS_TABLE = "customer_survivors"
MATCH_PROBABILITIES_TABLE = "customer_match_probabilities"

# Levels of agreement between two names. A typo or a name change on marriage still leaves one part matching.
AGREEMENT_LEVELS = ("whole name", "given name", "family name", "nothing")
# Initial estimate of the probability of each agreement level, given a true match.
_INITIAL_M_PROBABILITIES = np.array([0.6, 0.2, 0.15, 0.05])
_FIT_ITERATIONS = 500
# A block contains the customers who share a contact and agree on a name part.
_BLOCKING_KEY = ("kind", "digits", "contact", "level", "agreed")
_NORMALIZERS = {
    "customer_name": comparable_name,
    "customer_email": comparable_email,
    "customer_phone": comparable_phone,
}

# A shared contact's kind and frequency bucket (the number of digits in its customer count).
Evidence = tuple[str, int]


def customer_match_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_probability: float = 0.95,
) -> DataFrame:
    """Learn match probabilities from names, emails and phones, and merge duplicate customers into one record each.

    Returns every customer with their highest match probability and their surviving record: the person's oldest id
    and latest valid name, email and phone. Also writes the surviving records and the model. Customers with the same
    name but no shared contact aren't merged.
    """
    warehouse = open_target(spark, source, target)
    records = _read_customer_records(warehouse)
    with Scratch(spark) as scratch:
        names = _split_names(records)
        block_members = _explode_agreement_levels(
            scratch.save(_find_shared_contacts(names))
        )
        blocks = scratch.save(_aggregate_blocks(block_members))
        probabilities = _fit_match_model(names, blocks)
        candidate_links = scratch.save(
            _build_candidate_links(block_members, blocks, probabilities)
        )
        edges = candidate_links.filter(col("probability") >= min_probability).select(
            "customer_id", "least_id"
        )
        components = connected_components(edges, scratch).toDF("customer_id", "person")
        profiles = lookup_join(
            _build_customer_profiles(records), components, "customer_id"
        )
        profiles = scratch.save(
            profiles.withColumn("person", coalesce("person", "customer_id"))
        )

        survivors = _build_survivor_records(profiles)
        best_matches = candidate_links.groupBy("customer_id").agg(
            F.max("probability").alias("match_probability")
        )
        scored = (
            profiles.select("customer_id", "person")
            .join(best_matches, "customer_id", "left")
            .fillna(0)
        )
        tables = {
            MATCHES_TABLE: lookup_join(scored, survivors, "person").drop("person"),
            SURVIVORS_TABLE: survivors.drop("person"),
            MATCH_PROBABILITIES_TABLE: probabilities,
        }
        run_concurrently(
            spark, [partial(warehouse.replace, name, df) for name, df in tables.items()]
        )
    return warehouse.read(MATCHES_TABLE)


def fit(
    pair_counts: dict[Evidence, np.ndarray], baseline_counts: np.ndarray
) -> dict[Evidence, np.ndarray]:
    """Estimate the match probability for each evidence type and agreement level.

    ``pair_counts`` holds per-level counts of pairs that share a contact, and ``baseline_counts`` those of all pairs.
    Expectation maximization estimates the match prior for each evidence type and the m-probability of each level.
    """
    counts = np.array(list(pair_counts.values())).reshape(-1, len(AGREEMENT_LEVELS))
    u_probs = (baseline_counts + 1) / (baseline_counts.sum() + len(AGREEMENT_LEVELS))
    m_probs = _INITIAL_M_PROBABILITIES
    match_prior = np.full((len(counts), 1), 0.5)
    for _ in range(_FIT_ITERATIONS):
        posterior = (
            match_prior
            * m_probs
            / (match_prior * m_probs + (1 - match_prior) * u_probs)
        )
        expected_matches = counts * posterior
        m_probs = (expected_matches.sum(axis=0) + _INITIAL_M_PROBABILITIES) / (
            expected_matches.sum() + 1
        )
        match_prior = (expected_matches.sum(axis=1, keepdims=True) + 0.5) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
    return dict(zip(pair_counts, posterior))


def _read_customer_records(warehouse: Warehouse) -> DataFrame:
    stored = warehouse.read(CUSTOMER.stored_table).select(
        *CUSTOMER.columns, col("start_date").alias("seen_at")
    )
    staged = warehouse.read(CUSTOMER.staging_table).withColumnRenamed(
        LOAD_TIME, "seen_at"
    )
    return union_all([stored, staged]).filter(has_key(CUSTOMER))


def _split_names(records: DataFrame) -> DataFrame:
    """Add ``given`` and ``family`` names. ``family`` includes the first initial to separate most household members."""
    name = comparable_name("customer_name")
    family = concat(substring(name, 1, 1), substring_index(name, " ", -1))
    return records.withColumns(
        {"given": substring_index(name, " ", 1), "family": family}
    )


def _find_shared_contacts(names: DataFrame) -> DataFrame:
    """Return the distinct customer, name and contact combinations for contacts shared by multiple customers."""
    contacts = explode_contacts(names, ["customer_id", "given", "family"])
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(count_distinct("customer_id").alias("customers"))
        .filter(col("customers") > 1)
        .select(
            "kind", "contact", length(col("customers").cast("string")).alias("digits")
        )
    )
    return lookup_join(
        contacts, shared_contacts, ["kind", "contact"], "inner"
    ).distinct()


def _explode_agreement_levels(names: DataFrame) -> DataFrame:
    """Explode to one row per agreement ``level``, with the name part compared at that level in ``agreed``."""
    parts = array(concat("given", lit(" "), "family"), "given", "family", lit(""))
    levels = explode(map_from_arrays(lit(list(AGREEMENT_LEVELS)), parts)).alias(
        "level", "agreed"
    )
    return names.select("*", levels).dropna(subset="agreed").drop("given", "family")


def _aggregate_blocks(block_members: DataFrame) -> DataFrame:
    return block_members.groupBy(*_BLOCKING_KEY).agg(
        F.count("*").alias("names"),
        F.min("customer_id").alias("least_id"),
        (F.min("customer_id") != F.max("customer_id")).alias("has_several_ids"),
    )


def _fit_match_model(names: DataFrame, blocks: DataFrame) -> DataFrame:
    """Fit the model and return its match probabilities as a small lookup table."""
    all_names = _explode_agreement_levels(
        names.select("customer_id", "given", "family").distinct()
    )
    baseline_counts = _count_pairs(
        all_names.groupBy("level", "agreed").agg(F.count("*").alias("names"))
    )[()]
    model = fit(_count_pairs(blocks, "kind", "digits"), baseline_counts)
    rows = [
        (*evidence, *entry)
        for evidence in model
        for entry in zip(AGREEMENT_LEVELS, model[evidence].tolist())
    ]
    return create_literal_df(
        names.sparkSession,
        rows,
        "kind string, digits int, level string, probability double",
    )


def _build_candidate_links(
    block_members: DataFrame, blocks: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Link each customer to the ``least_id`` of each of their blocks, with that block's match ``probability``.

    Every pair in a block matches at least that well, so linking to one member yields the same connected components
    as linking all pairs.
    """
    links = lookup_join(
        block_members, blocks.filter("has_several_ids"), _BLOCKING_KEY, "inner"
    )
    return lookup_join(links, probabilities, ["kind", "digits", "level"]).select(
        "customer_id", "least_id", "probability"
    )


def _count_pairs(blocks: DataFrame, *group_columns: str) -> dict[tuple, np.ndarray]:
    """Count the name pairs that agree at exactly each level. Collects only a few totals, regardless of block count."""
    pair_count = F.sum(col("names") * (col("names") - 1.0) / 2)
    counts_by_key = defaultdict(lambda: np.zeros(len(AGREEMENT_LEVELS)))
    for *key, level, count in sorted(
        blocks.groupBy(*group_columns, "level").agg(pair_count).collect()
    ):
        counts_by_key[tuple(key)][AGREEMENT_LEVELS.index(level)] = count
    for counts in counts_by_key.values():
        whole, given, family, total = counts
        counts[:] = whole, given - whole, family - whole, total - given - family + whole
    return counts_by_key


def _build_customer_profiles(records: DataFrame) -> DataFrame:
    """Return each customer's ``first_seen`` time and each attribute's latest valid ``value`` with its timestamp."""
    latest_values = [
        F.max(
            when(
                normalize(name).isNotNull(), struct("seen_at", col(name).alias("value"))
            )
        ).alias(name)
        for name, normalize in _NORMALIZERS.items()
    ]
    return records.groupBy("customer_id").agg(
        F.min("seen_at").alias("first_seen"), *latest_values
    )


def _build_survivor_records(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("person").agg(
        F.min(struct("first_seen", "customer_id")).customer_id.alias(
            "surviving_customer_id"
        ),
        F.count("*").alias("merged_customers"),
        *[F.max(name).value.alias(name) for name in CUSTOMER.attributes],
    )
