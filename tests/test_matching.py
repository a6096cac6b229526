"""Tests for customer entity resolution. All names and contact details are synthetic."""

from datetime import datetime
from itertools import combinations
from random import Random

import pytest

from tests.support import to_multiset, create_df, run_sql, write_tables
from tillhouse import matching
from tillhouse.jobs import load_reference_sql
from tillhouse.matching.names import find_similar_pairs


def make_customer(customer_id, name=None, email=None, phone=None, year=2023):
    return customer_id, name, email, phone, datetime(year, 1, 1), None, True


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_fuzzy_pairs(names):
    min_distances = {}
    for (left_id, left_name), (right_id, right_name) in combinations(sorted(names), 2):
        if (
            left_id != right_id
            and abs(len(left_name) - len(right_name)) <= 1
            and (distance := edit_distance(left_name, right_name)) <= 1
        ):
            min_distances[left_id, right_id] = min(
                distance, min_distances.get((left_id, right_id), 1)
            )
    return [(*pair, distance) for pair, distance in min_distances.items()]


@pytest.mark.parametrize("chunk_size", [4, 256])
def test_similar_pairs_match_brute_force_on_unicode_names(spark, chunk_size):
    rng = Random(1)
    alphabet = [
        "a",
        "b",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "\N{SNOWMAN}",
        "\N{GRINNING FACE}",
    ]
    names = {
        (str(rng.randrange(150)), "".join(rng.choices(alphabet, k=rng.randint(1, 5))))
        for _ in range(200)
    }
    names |= {(f"hot {n}", "abab") for n in range(60)}
    pairs_df = find_similar_pairs(
        create_df(spark, names, "customer_id string, name string"), chunk_size
    )
    assert to_multiset(pairs_df) == to_multiset(reference_fuzzy_pairs(names))


@pytest.mark.parametrize(
    "job", [matching.similar_customer_names, matching.customer_identity_clusters]
)
def test_matches_reference_sql_with_long_chains_and_unicode_names(
    spark, large_shop, job
):
    assert to_multiset(job(spark, large_shop)) == to_multiset(
        run_sql(large_shop, load_reference_sql(job))
    )


def test_clustering_ignores_email_to_phone_matches_and_all_zero_contacts(
    spark, tmp_path
):
    rows = [
        make_customer("1", email="0999"),
        make_customer("2", phone="0999"),
        *[make_customer(n, email="000") for n in "34"],
    ]
    clusters_df = matching.customer_identity_clusters(
        spark, write_tables(tmp_path, {"customer_dim": rows})
    )
    assert to_multiset(clusters_df) == to_multiset((n, n, 1) for n in "1234")


def test_merges_duplicates_but_not_customers_sharing_only_name_or_phone(
    spark, tmp_path, target, warehouse
):
    rng = Random(2)
    words = ["".join(rng.choices("bdklmnrstaeiou", k=7)) for _ in range(60)]
    names = [f"{rng.choice(words[:30])} {rng.choice(words[30:])}" for _ in range(900)]
    # A third of the customers share one phone number, as with a company switchboard.
    phones = [f"0999-{n + 1}" if n < 600 else "0999-0" for n in range(900)]
    stored = [
        make_customer(f"old {n}", names[n], f"{n}@example.com", phones[n])
        for n in range(900)
    ]
    duplicates = [
        (
            f"new {n}",
            rng.choice([names[n].upper(), names[n] + "x", names[n][:2] + names[n][3:]]),
        )
        + (
            (f" {n}@EXAMPLE.com", "nan")
            if n % 2
            else (None, phones[n].replace("-", " "))
        )
        + (datetime(2024, 6, 1),)
        for n in range(90)
    ]
    source = write_tables(
        tmp_path, {"customer_dim": stored, "stg_customer_data": duplicates}
    )

    matches_by_id = {
        row.customer_id: row
        for row in matching.customer_match_model(spark, source, target).collect()
    }
    assert {key: row.surviving_customer_id for key, row in matches_by_id.items()} == {
        key: key.replace("new", "old") for key, *_ in stored + duplicates
    }
    assert (
        matches_by_id["new 1"].match_probability
        > 0.95
        > matches_by_id["old 700"].match_probability
    )
    assert matches_by_id["old 1"][3:] == (
        2,
        duplicates[1][1],
        " 1@EXAMPLE.com",
        "0999-2",
    )
    assert warehouse.read("customer_survivors").count() == 900


@pytest.mark.parametrize("shop", ["odd", "empty"])
def test_match_model_returns_one_row_per_customer(spark, request, shop):
    source = request.getfixturevalue(shop)
    customer_ids_sql = "SELECT DISTINCT customer_id FROM (FROM customer_dim UNION ALL BY NAME FROM stg_customer_data)"
    matches_df = matching.customer_match_model(spark, source).filter(
        "match_probability BETWEEN 0 AND 1"
    )
    assert to_multiset(matches_df.select("customer_id")) == to_multiset(
        run_sql(source, f"{customer_ids_sql} WHERE customer_id <> 'nan'")
    )


def test_similar_pairs_handle_long_names_of_one_repeated_character(spark):
    names = [("1", "a" * 20_000), ("2", "a" * 19_999), ("3", "a" * 19_997)]
    assert to_multiset(
        find_similar_pairs(create_df(spark, names, "customer_id string, name string"))
    ) == to_multiset([("1", "2", 1)])
