"""Handle non-null sentinel values that represent missing data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Strings that represent a missing value in raw files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder that legacy loads wrote to staging and warehouse tables for missing strings.
NAN_TEXT = "nan"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def token_to_null(text: Column | str) -> Column:
    """Replace missing-value tokens in a raw field with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def nan_to_null(text: Column | str) -> Column:
    """Replace the stored placeholder ``nan`` with null."""
    text = as_column(text)
    return when(text != NAN_TEXT, text)


def is_present(text: Column | str) -> Column:
    """Check that a stored string is neither null nor the placeholder ``nan``."""
    text = as_column(text)
    return text.isNotNull() & (text != NAN_TEXT)


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite doubles with null. Spark sorts NaN above infinity, so one comparison covers both."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)
