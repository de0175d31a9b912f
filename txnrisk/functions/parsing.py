"""Strict, non-failing parsers for the text columns of raw drops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time layout: date, a space or 'T', time, an optional
# fraction of up to six digits and an optional zone offset or 'Z'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

# Accepted amount layout: optional sign, digits, optional fraction.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_timestamp_text(c: Column | str) -> Column:
    """Text to a timestamp, or NULL when the text is not a valid instant.

    Outer white space is ignored and an offset is applied, so the result is the
    UTC instant.  Impossible dates (February 30, month 13, year 0) and any other
    layout give NULL instead of an error.
    """
    text = strip_space(c)
    valid = text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000")
    return F.when(valid, text.try_cast("timestamp"))


def parse_amount_text(c: Column | str) -> Column:
    """Trimmed decimal text to a double; NULL for anything else (NaN included)."""
    text = strip_space(c)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def amount_or_zero(c: Column | str, value: float = 0.0) -> Column:
    """The parsed amount, with missing or unreadable amounts set to ``value``."""
    return F.coalesce(parse_amount_text(c), F.lit(float(value)))


def round_cents(c: Column | str, scale: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy's ``round`` does."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * factor) / factor
