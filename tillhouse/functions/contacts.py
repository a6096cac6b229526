"""Normalize names, emails and phone numbers for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, when

from tillhouse.functions.missing import NAN_TEXT

# Default value that the shop's forms use when a customer provides no email address.
PLACEHOLDER_EMAIL = "none@example.com"


def comparable_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if it is empty or ``nan``."""
    normalized = regexp_replace(trim(lower(name)), " {2,}", " ")
    return when(~normalized.isin("", NAN_TEXT), normalized)


def comparable_email(email: Column | str) -> Column:
    """Lowercase and trim an email address. Return null for placeholders, such as an all-zero string."""
    normalized = lower(trim(email))
    return when(
        normalized.rlike("[^0]") & ~normalized.isin(NAN_TEXT, PLACEHOLDER_EMAIL),
        normalized,
    )


def comparable_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null if the result is empty or all zeros."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(digits.rlike("[1-9]"), digits)
