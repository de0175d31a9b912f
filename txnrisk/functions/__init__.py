"""Column-to-Column building blocks shared by the ETL, generation and scoring."""

from txnrisk.functions.calendar import (day_of_week, hour_of, is_night, is_weekend,
                                        month_of)
from txnrisk.functions.flags import (HIGH_RISK_COUNTRIES, amount_log, equals_flag,
                                     is_high_risk_country, is_mobile_device,
                                     is_online_transaction)
from txnrisk.functions.parsing import (amount_or_zero, parse_amount_text,
                                       parse_timestamp_text, round_cents, strip_space)

__all__ = [
    "HIGH_RISK_COUNTRIES", "amount_log", "amount_or_zero", "day_of_week", "equals_flag",
    "hour_of", "is_high_risk_country", "is_mobile_device", "is_night",
    "is_online_transaction", "is_weekend", "month_of", "parse_amount_text",
    "parse_timestamp_text", "round_cents",
    "strip_space",
]
