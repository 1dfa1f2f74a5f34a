"""Normalize free-form phone numbers and email addresses for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_digits(phone_col: str = "phone") -> Column:
    """Extract the ASCII digits of a phone number, preserving leading zeros. Return null if there are none."""
    return F.nullif(F.regexp_replace(phone_col, "[^0-9]+", ""), F.lit(""))


def normalize_email(email_col: str = "email") -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters. Return null if the result is empty.

    Non-ASCII letters are unchanged, because case folding them could merge two distinct addresses.
    """
    return F.nullif(
        F.translate(F.trim(email_col), ascii_uppercase, ascii_lowercase), F.lit("")
    )
