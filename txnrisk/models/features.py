"""Model inputs and the feature settings saved with every model.

A model records the calendar and country list it was trained with; scoring
rebuilds every derived feature from base columns with those settings, so
training and serving can never disagree on, say, which days are weekend.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import HIGH_RISK_COUNTRIES
from txnrisk.operators.clean import derive_features

BASE_COLUMNS = ["timestamp", "amount", "merchant_category", "merchant_country",
                "transaction_type", "device_type"]


@dataclass(frozen=True)
class FeatureSettings:
    """The calendar, country list and model inputs a model was trained with."""
    calendar: str = "sunday1"
    countries: tuple[str, ...] = HIGH_RISK_COUNTRIES
    categorical: tuple[str, ...] = ("merchant_category", "transaction_type", "device_type")
    numeric: tuple[str, ...] = ("amount", "amount_log", "hour", "day_of_week", "is_weekend",
                                "is_night", "is_high_risk_country", "is_online_transaction",
                                "is_mobile_device")
    label: str = "is_fraud"
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureSettings":
        d = json.loads(text)
        for k in ("countries", "categorical", "numeric"):
            d[k] = tuple(d[k])
        return FeatureSettings(**d)


def model_inputs(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Recompute the derived features from base columns with the model's settings."""
    out = derive_features(df, settings.calendar, settings.countries)
    return out.withColumns({c: F.col(c).cast("double") for c in settings.numeric})
