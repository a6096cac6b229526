"""Monetary arithmetic in whole cents, so that sums are independent of row order.

A price is interpreted as the shortest decimal that round-trips to the same double. Cent amounts use a decimal type
that supports prices below 10 ** 26; larger prices are treated as infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, when

from tillhouse.functions.missing import as_column, finite

_CENTS_TYPE = "decimal(28,0)"
# As a double, a price like 1.005 is slightly below the half cent. The epsilon in this factor makes it round up.
_CENTS_PER_UNIT = 100 * (1 + 2**-51)
# Prices below this threshold are rounded as doubles, which is much faster than casting to decimal.
_MAX_TYPICAL_PRICE = 1e9


def cents(price: Column | str) -> Column:
    """Convert a price to whole cents, rounding half away from zero. Return null for non-finite prices."""
    price = as_column(price)
    rounded_cents = (price * _CENTS_PER_UNIT + signum(price) * 0.5).cast("long")
    decimal_cents = price.try_cast("decimal(28,2)") * 100
    return when(
        F.abs(price) < _MAX_TYPICAL_PRICE, rounded_cents.cast(_CENTS_TYPE)
    ).otherwise(decimal_cents.cast(_CENTS_TYPE))


def sum_prices(price: Column | str, quantity: Column | int = 1) -> Column:
    """Sum finite prices times ``quantity`` as an unrounded double. Return null if there are no finite prices.

    Whole cents are summed separately from the remainder, so their total is exact up to 2 ** 53 cents.
    """
    whole_cents = rint(finite(price) * 100)
    return F.sum(whole_cents * quantity) / 100 + F.sum(
        (as_column(price) - whole_cents / 100) * quantity
    )


def sum_line_cents(quantity: Column | str, price: Column | str) -> Column:
    """Sum quantity times finite unit price in cents, rounding only the final total."""
    quantity = as_column(quantity)
    price = as_column(price)
    remainder = price.try_cast("decimal(34,19)") * 100 - cents(price).try_cast(
        "decimal(17,0)"
    )
    fractional_cents = when(
        rint(price * 100) / 100 != price, remainder.cast("decimal(17,17)")
    )
    total = F.sum(quantity * cents(price)) + coalesce(
        F.sum(quantity * fractional_cents), lit(0)
    )
    return F.round(total).cast("decimal(38,0)")


def from_cents(amount: Column | str) -> Column:
    """Convert cents to a double in the shop's currency."""
    return as_column(amount).cast("double") / 100
