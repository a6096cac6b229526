"""Numeric parsing, and count and sum helpers that default to 0."""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lpad, regexp_extract, when
from pyspark.sql.types import DataType, DoubleType, LongType

from tillhouse.functions.missing import as_column

# Stricter than a cast, which would also accept 1e5, 1d, Infinity and tabs.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+\.[0-9]+ *\z"
LEADING_ZERO_PATTERN = r"\A *[+-]?0[0-9]+(\.[0-9]+)? *\z"
_PRICE_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_QUANTITY_PATTERN = r"\A *([+-]?[0-9]+)(\.0+)? *\z"
_LONG_DIGITS = 18


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for invalid numbers. ``3.0`` is a valid integer; ``3.5`` is not."""
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_PRICE_PATTERN), text.cast(data_type))
    if isinstance(data_type, LongType):
        return regexp_extract(text, _QUANTITY_PATTERN, 1).try_cast(data_type)
    return text


def add_to_digit_string(digits: str, addend: int) -> str:
    """Add an integer to an arbitrary-length digit string and return the sum as a string."""
    return str(
        Context(prec=len(digits) + _LONG_DIGITS + 1).add(Decimal(digits), addend)
    )


def add_column_to_digit_string(digits: str, addend: Column) -> Column:
    """Add an integer column to a digit string, like ``add_to_digit_string``.

    Only the low-order digits are added per row. The high-order digits are precomputed with and without a carry.
    """
    high_digits = digits[:-_LONG_DIGITS]
    low_sum = addend + int(digits[-_LONG_DIGITS:])
    if not high_digits:
        return low_sum.cast("string")
    high_with_carry = when(
        low_sum >= 10**_LONG_DIGITS, add_to_digit_string(high_digits, 1)
    ).otherwise(high_digits)
    return concat(
        high_with_carry,
        lpad((low_sum % 10**_LONG_DIGITS).cast("string"), _LONG_DIGITS, "0"),
    )


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return coalesce(amount, lit(0))


def positive_or_null(quantity: Column | str) -> Column:
    """Return the quantity if it is positive, otherwise null."""
    quantity = as_column(quantity)
    return when(quantity > 0, quantity)


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, defaulting to 0."""
    return zero_if_null(F.sum(when(condition, as_column(amount))))
