"""The ETL's cleaning steps as composable table operators.

``clean_transactions`` is the whole transformation: parse the event time,
fill missing merchant text and amounts, keep one row per transaction_id,
derive the nine features and project the 19 processed columns.  It needs a
single shuffle (the deduplication); everything else is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions import (HIGH_RISK_COUNTRIES, amount_log, day_of_week, hour_of,
                               is_high_risk_country, is_mobile_device, is_night,
                               is_online_transaction, is_weekend, month_of,
                               parse_amount_text, parse_timestamp_text)
from txnrisk.schemas import MERCHANT_TEXT_COLUMNS, PROCESSED_COLUMNS


def parse_timestamp(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Replace the text event time by the UTC instant it denotes (NULL if invalid)."""
    if isinstance(df.schema[col].dataType, T.StringType):
        return df.withColumn(col, parse_timestamp_text(col))
    return df.withColumn(col, F.col(col).cast("timestamp"))


def fill_text(df: DataFrame, cols: Sequence[str] = tuple(MERCHANT_TEXT_COLUMNS),
              value: str = "unknown") -> DataFrame:
    """Replace NULL text by ``value``; present text, empty included, is untouched."""
    return df.fillna(value, subset=list(cols))


def fill_amount(df: DataFrame, col: str = "amount", value: float = 0.0) -> DataFrame:
    """Read the amount as a number; NULL, NaN and unreadable text become ``value``."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        parsed = parse_amount_text(c)
    else:
        parsed = c.cast("double")
    filled = F.when(parsed.isNull() | F.isnan(parsed), F.lit(float(value))).otherwise(parsed)
    return df.withColumn(col, filled)


def _default_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    if "ingested_at" in df.columns:
        return [F.col("ingested_at").desc()]
    order = []
    if "timestamp" in df.columns:
        order.append(F.col("timestamp").asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != "timestamp"
              and not isinstance(df.schema[c].dataType, (T.MapType, T.ArrayType, T.StructType))]
    return order


def deduplicate(df: DataFrame, keys: Sequence[str] = ("transaction_id",),
                order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by``.

    The default keeps the latest arrival (largest ``ingested_at``) when the
    table has arrival times, else the earliest event time.  NULL keys form one
    group.  ``row_number() == 1`` lets Spark cut each map partition to one row
    per key before the shuffle, so a hot key costs one row per map task.
    """
    order = list(order_by) if order_by is not None else _default_order(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_copy_rank", F.row_number().over(w))
            .filter(F.col("_copy_rank") == 1).drop("_copy_rank"))


def latest_arrival(df: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """One row per key, the latest-arriving copy (copies arriving together are identical)."""
    return deduplicate(df, keys, [F.col("ingested_at").desc()])


def first_arrival(df: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """One row per key, the first-arriving copy."""
    return deduplicate(df, keys, [F.col("ingested_at").asc()])


def derive_features(df: DataFrame, calendar: str = "sunday1",
                    countries: Sequence[str] = HIGH_RISK_COUNTRIES) -> DataFrame:
    """Add the nine derived features from the parsed timestamp and filled columns."""
    ts = F.col("timestamp")
    return df.withColumns({
        "hour": hour_of(ts),
        "day_of_week": day_of_week(ts, calendar),
        "month": month_of(ts),
        "is_weekend": is_weekend(ts, calendar),
        "is_night": is_night(ts),
        "amount_log": amount_log("amount"),
        "is_high_risk_country": is_high_risk_country("merchant_country", countries),
        "is_online_transaction": is_online_transaction("transaction_type"),
        "is_mobile_device": is_mobile_device("device_type"),
    })


def select_features(df: DataFrame) -> DataFrame:
    """Project onto the 19 processed columns in their fixed order."""
    return df.select(*PROCESSED_COLUMNS)


def _label_as_int(df: DataFrame) -> DataFrame:
    if isinstance(df.schema["is_fraud"].dataType, T.IntegerType):
        return df
    return df.withColumn("is_fraud", F.col("is_fraud").try_cast("int"))


def clean_rows(df: DataFrame, calendar: str = "sunday1",
               countries: Sequence[str] = HIGH_RISK_COUNTRIES) -> DataFrame:
    """Parse, fill and derive features row by row, without deduplication."""
    out = parse_timestamp(df)
    out = fill_text(out)
    out = fill_amount(out)
    out = _label_as_int(out)
    return derive_features(out, calendar, countries)


def clean_transactions(df: DataFrame, calendar: str = "sunday1",
                       countries: Sequence[str] = HIGH_RISK_COUNTRIES,
                       keep: str = "latest", with_arrival: bool = False) -> DataFrame:
    """The ETL transformation: raw rows to the 19-column processed table.

    ``keep`` picks which copy of a repeated transaction_id survives: the
    ``latest`` or ``first`` arrival (needs ``ingested_at``), or ``earliest``
    event time.  Only deduplication removes rows.  ``with_arrival`` appends
    the surviving row's ``ingested_at``.
    """
    extra = ["ingested_at"] if "ingested_at" in df.columns else []
    base = df.select(*[c for c in PROCESSED_COLUMNS if c in df.columns
                       and c not in ("amount_log", "is_high_risk_country",
                                     "is_online_transaction", "is_mobile_device",
                                     "hour", "day_of_week", "month", "is_weekend",
                                     "is_night")], *extra)
    out = parse_timestamp(base)
    out = fill_text(out)
    out = fill_amount(out)
    out = _label_as_int(out)
    if keep == "latest" and extra:
        out = latest_arrival(out)
    elif keep == "first" and extra:
        out = first_arrival(out)
    else:
        out = deduplicate(out.drop(*extra), order_by=_default_order(out.drop(*extra),
                                                                     ["transaction_id"]))
    out = derive_features(out, calendar, countries)
    if with_arrival and extra:
        return out.select(*PROCESSED_COLUMNS, "ingested_at")
    return select_features(out)


def current_table(raw: DataFrame, calendar: str = "sunday1") -> DataFrame:
    """The current processed table: the latest arrival of every id, cleaned."""
    return clean_transactions(raw, calendar=calendar, keep="latest")
