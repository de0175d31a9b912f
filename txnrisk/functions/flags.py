"""Amount and categorical flags of the feature table (exact text matches)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries flagged as high risk by default (exact, case-sensitive names).
HIGH_RISK_COUNTRIES = ("Russia", "China", "Nigeria", "Brazil")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_log(amount: Column | str) -> Column:
    """ln(amount + 1); NULL when amount <= -1 (no infinities or NaN)."""
    return F.log(_col(amount) + F.lit(1.0))


def equals_flag(c: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0 (never NULL)."""
    return F.when(_col(c) == F.lit(value), 1).otherwise(0)


def is_high_risk_country(c: Column | str, countries: Sequence[str] = HIGH_RISK_COUNTRIES) -> Column:
    """1 when the country is in ``countries`` (exact text), else 0."""
    return F.when(_col(c).isin(*countries), 1).otherwise(0)


def is_online_transaction(c: Column | str) -> Column:
    """1 for the transaction type 'online', else 0."""
    return equals_flag(c, "online")


def is_mobile_device(c: Column | str) -> Column:
    """1 for the device type 'mobile', else 0."""
    return equals_flag(c, "mobile")
