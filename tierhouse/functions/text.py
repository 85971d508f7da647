"""Text normalisation and pseudonymisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Upper-case text and trim leading and trailing spaces. Tabs and inner spaces are preserved."""
    return F.upper(F.trim(text))


def normalize_email(email: Column | str) -> Column:
    """Lower-case an email and trim leading and trailing spaces."""
    return F.lower(F.trim(email))


def mask_email(email: Column | str) -> Column:
    """Replace the local part of the normalised email with its MD5 hash.

    Returns null if there is no `@`, and drops anything after a second `@`. The result is a
    pseudonymous join key, not anonymised data: an unsalted hash is open to dictionary attacks.
    """
    parts = F.split(normalize_email(email), "@")
    return F.concat(F.md5(F.get(parts, 0)), F.lit("@"), F.get(parts, 1))


def is_email_address(email: Column | str) -> Column:
    """Check that a string has exactly one `@`, with a non-empty local part and domain."""
    return F.rlike(email, F.lit(r"\A[^@]+@[^@]+\z"))
