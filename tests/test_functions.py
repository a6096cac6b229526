from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import create_df
from tillhouse.functions.contacts import (
    comparable_email,
    comparable_name,
    comparable_phone,
)
from tillhouse.functions.dates import hour_of, parse_feed_date
from tillhouse.functions.missing import MISSING_TOKENS, token_to_null
from tillhouse.functions.money import cents, sum_line_cents
from tillhouse.functions.numbers import parse_as
from tillhouse.schema import PRICE, LONG


def assert_maps(spark, transform, expected, input_type="string"):
    input_df = create_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert dict(input_df.select("value", transform(col("value"))).collect()) == expected


def test_parses_only_valid_month_day_year_dates(spark):
    valid = {
        "1/5/2023": datetime(2023, 1, 5),
        " 02/29/2024  ": datetime(2024, 2, 29),
        "9/3/2023": datetime(2023, 9, 3),
        "10/10/1582": datetime(1582, 10, 10),
        "12/31/0001": datetime(1, 12, 31),
    }
    invalid = [
        None,
        "",
        "nan",
        "02/29/2023",
        "13/1/2024",
        "0/1/2024",
        "1/1/0000",
        "1/5/23",
        "2024-06-03",
        "\t1/5/2023",
    ]
    assert_maps(spark, parse_feed_date, valid | dict.fromkeys(invalid))


def test_strict_date_parsing_allows_missing_values_and_raises_on_invalid_text(spark):
    def parse_strict(text):
        return parse_feed_date(text, strict=True)

    assert_maps(
        spark, parse_strict, {None: None, "nan": None, "1/5/2023": datetime(2023, 1, 5)}
    )
    with pytest.raises(PySparkException, match="not a M/D/YYYY date: TBD"):
        assert_maps(spark, parse_strict, {"TBD": None})


def test_missing_tokens_must_match_exactly(spark):
    assert_maps(
        spark,
        token_to_null,
        dict.fromkeys(MISSING_TOKENS) | {text: text for text in (" NA", "Nan", "none")},
    )


def test_prices_must_be_plain_decimals(spark):
    invalid = ["1e3", "1.", ".5", "12,50", "$1", "1d", "Infinity", "\t1", "- 1"]
    assert_maps(
        spark,
        lambda text: parse_as(text, PRICE),
        {" +1.50 ": 1.5, "-007": -7.0} | dict.fromkeys(invalid),
    )


def test_quantities_must_be_64_bit_integers(spark):
    valid = {
        "3.00": 3,
        " -4 ": -4,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "7": 7,
    }
    assert_maps(
        spark,
        lambda text: parse_as(text, LONG),
        valid | dict.fromkeys(["3.5", "3.", str(2**63)]),
    )


def test_half_cents_round_away_from_zero(spark):
    expected = {
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        2.675: 268,
        1.0049: 100,
        19.99: 1999,
        inf: None,
        None: None,
    }
    assert_maps(spark, cents, expected, "double")


def test_cents_match_decimal_arithmetic(spark):
    prices_df = spark.range(-300_000, 300_000).select(
        (col("id") * 7 / 1000).alias("price")
    )
    assert prices_df.filter(
        cents("price") != col("price").cast("decimal(18,2)") * 100
    ).isEmpty()


def test_fractional_cents_are_rounded_after_summing(spark):
    line_items_df = create_df(
        spark,
        [(3, 0.004), (1, 0.003), (None, 5.0), (2, nan)],
        "quantity bigint, price double",
    )
    assert line_items_df.agg(sum_line_cents("quantity", "price")).first()[0] == 2


def test_line_item_sums_are_exact_at_extreme_magnitudes(spark):
    def compute_totals(*line_items):
        df = create_df(spark, line_items, "quantity bigint, price double")
        return {
            df.repartition(num_partitions)
            .agg(sum_line_cents("quantity", "price"))
            .first()[0]
            for num_partitions in (1, 7)
        }

    assert compute_totals((30_000, 1 / 3)) == {1_000_000}
    assert compute_totals((10**12, 1.23456789e-7)) == {12_345_679}
    assert compute_totals(
        (10**9, 99_999_999.99), *[(1, 0.015)] * 101, (-(10**9), 99_999_999.98)
    ) == {10**9 + 152}
    assert compute_totals((3, 1e17), (1, 0.01)) == {3 * 10**19 + 1}


def test_preserves_hour_in_session_time_zone_dst_gap(spark):
    assert_maps(
        spark,
        hour_of,
        {datetime(2023, 9, 3, 0, 30): datetime(2023, 9, 3)},
        "timestamp_ntz",
    )


def test_normalizes_contact_fields(spark):
    # These contacts are synthetic test data.
    assert_maps(
        spark, comparable_name, {"  Ann   OAK ": "ann oak", " NaN": None, " ": None}
    )
    assert_maps(
        spark,
        comparable_email,
        {" Ann@Example.com": "ann@example.com", "NONE@example.com": None},
    )
    assert_maps(
        spark,
        comparable_phone,
        {"(0999) 12-3": "0999123", "000-000": None, "nan": None},
    )
