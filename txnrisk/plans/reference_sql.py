"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is an independent, plain-SQL statement of one job's result
over the same Parquet tables registered as views under their table names.
The test suite runs them in DuckDB and compares them with the Spark jobs.
Timestamps are returned as naive UTC values.
"""

from __future__ import annotations

# Outer white space removed.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

# Accepted event-time layout (anchored by regexp_full_match).
_TS_PATTERN = r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def _ts(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_TS_PATTERN}') AND NOT starts_with({t}, '0000') "
            f"THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
            f"THEN {t} ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END)")


def _amount(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _filled(x: str) -> str:
    return f"coalesce({_amount(x)}, 0.0)"


def _log(x: str) -> str:
    return f"(CASE WHEN {x} > -1 THEN ln({x} + 1) END)"


def _utc(x: str) -> str:
    return f"timezone('UTC', {x})"


_COUNTRIES = "('Russia', 'China', 'Nigeria', 'Brazil')"

# Rows parsed and filled, one per raw row, with arrival time kept.
_PREPARED = f"""
prepared AS (
  SELECT transaction_id, {_ts('timestamp')} AS ts, {_filled('amount')} AS amount,
         coalesce(merchant_category, 'unknown') AS merchant_category,
         coalesce(merchant_name, 'unknown') AS merchant_name,
         coalesce(merchant_city, 'unknown') AS merchant_city,
         coalesce(merchant_country, 'unknown') AS merchant_country,
         transaction_type, device_type, is_fraud, ingested_at
  FROM card_txns
)"""


def _features(src: str) -> str:
    return f"""
SELECT transaction_id, ts AS timestamp, amount, {_log('amount')} AS amount_log,
       merchant_category, merchant_name, merchant_city, merchant_country,
       transaction_type, device_type,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN dayofweek(ts) + 1 IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN merchant_country IN {_COUNTRIES} THEN 1 ELSE 0 END AS is_high_risk_country,
       CASE WHEN transaction_type = 'online' THEN 1 ELSE 0 END AS is_online_transaction,
       CASE WHEN device_type = 'mobile' THEN 1 ELSE 0 END AS is_mobile_device,
       is_fraud
FROM {src}"""


# The current processed table: the latest arrival of every id, cleaned.
_CURRENT = f"""WITH {_PREPARED},
latest AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
cur AS ({_features('latest')})
"""

CLEAN_TRANSACTIONS_SQL = _CURRENT + "SELECT * FROM cur"

# Amounts of the current table per category (exact reference for the quantile sketch).
CURRENT_AMOUNTS_SQL = _CURRENT + ", a AS (SELECT merchant_category, amount FROM cur)"

# Exact rows and distinct cards per event day (reference for the distinct-count sketch).
DISTINCT_CARDS_DAILY_EXACT_SQL = f"""
WITH p AS (SELECT {_ts('timestamp')} AS ts, replace(card_number, ' ', '') AS card FROM card_txns)
SELECT CAST(ts AS DATE) AS date, count(*) AS rows, count(DISTINCT card) AS cards
FROM p WHERE ts IS NOT NULL AND card IS NOT NULL GROUP BY 1"""

# The first arrival of every id, cleaned, with its arrival time.
_FIRST = f"""WITH {_PREPARED},
first AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
),
firsts AS (SELECT f.*, timezone('UTC', ingested_at) AS ingested_at
           FROM ({_features('first')}) f JOIN first USING (transaction_id))
"""

STREAM_CLEAN_INGEST_SQL = _FIRST + "SELECT * FROM firsts"

# First arrivals counted per event day when they arrive at most seven days late.
STREAM_DAILY_FRAUD_WINDOW_SQL = _FIRST + """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_cases,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM firsts
WHERE timestamp IS NOT NULL AND ingested_at <= timestamp + INTERVAL 7 DAY
GROUP BY 1"""

SELECT_FEATURES_SQL = f"WITH {_PREPARED}\n{_features('prepared')}"

DEDUP_TRANSACTIONS_SQL = """
SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM card_txns
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT transaction_id, timestamp AS raw_timestamp, {_ts('timestamp')} AS timestamp FROM card_txns
"""

FILL_MERCHANT_FIELDS_SQL = """
SELECT transaction_id, coalesce(merchant_category, 'unknown') AS merchant_category,
       coalesce(merchant_name, 'unknown') AS merchant_name,
       coalesce(merchant_city, 'unknown') AS merchant_city,
       coalesce(merchant_country, 'unknown') AS merchant_country
FROM card_txns
"""

FILL_AMOUNT_SQL = f"""
SELECT transaction_id, amount AS raw_amount, {_filled('amount')} AS amount FROM card_txns
"""

_PARSED = f"parsed AS (SELECT transaction_id, {_ts('timestamp')} AS ts FROM card_txns)"

FEATURE_HOUR_SQL = f"""WITH {_PARSED}
SELECT transaction_id, ts AS timestamp, CAST(hour(ts) AS INTEGER) AS hour FROM parsed"""

FEATURE_DAY_OF_WEEK_SQL = f"""WITH {_PARSED}
SELECT transaction_id, ts AS timestamp, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_sunday1,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_monday0 FROM parsed"""

FEATURE_MONTH_SQL = f"""WITH {_PARSED}
SELECT transaction_id, ts AS timestamp, CAST(month(ts) AS INTEGER) AS month FROM parsed"""

FEATURE_IS_WEEKEND_SQL = f"""WITH {_PARSED}
SELECT transaction_id, ts AS timestamp,
       CASE WHEN dayofweek(ts) + 1 IN (6, 7) THEN 1 ELSE 0 END AS weekend_sunday1,
       CASE WHEN isodow(ts) - 1 IN (5, 6) THEN 1 ELSE 0 END AS weekend_monday0 FROM parsed"""

FEATURE_IS_NIGHT_SQL = f"""WITH {_PARSED}
SELECT transaction_id, ts AS timestamp,
       CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END AS is_night FROM parsed"""

FEATURE_AMOUNT_LOG_SQL = f"""WITH a AS (SELECT transaction_id, {_filled('amount')} AS amount FROM card_txns)
SELECT transaction_id, amount, {_log('amount')} AS amount_log FROM a"""

ROUND_AMOUNT_SQL = f"""WITH a AS (SELECT transaction_id, {_filled('amount')} AS amount FROM card_txns)
SELECT transaction_id, amount, round_even(amount * 100, 0) / 100 AS amount_cents FROM a"""

FEATURE_HIGH_RISK_COUNTRY_SQL = f"""
SELECT transaction_id, merchant_country,
       CASE WHEN merchant_country IN {_COUNTRIES} THEN 1 ELSE 0 END AS is_high_risk_country
FROM card_txns"""

FEATURE_IS_ONLINE_SQL = """
SELECT transaction_id, transaction_type,
       CASE WHEN transaction_type = 'online' THEN 1 ELSE 0 END AS is_online_transaction FROM card_txns"""

FEATURE_IS_MOBILE_SQL = """
SELECT transaction_id, device_type,
       CASE WHEN device_type = 'mobile' THEN 1 ELSE 0 END AS is_mobile_device FROM card_txns"""

DAILY_FRAUD_RATE_SQL = _CURRENT + """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_cases,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM cur WHERE timestamp IS NOT NULL GROUP BY 1"""

FRAUD_SUMMARY_SQL = _CURRENT + """,
s AS (SELECT count(*) AS t, count(*) FILTER (WHERE is_fraud = 1) AS d FROM cur)
SELECT t AS total_transactions, d AS detected_fraud,
       CASE WHEN t > 0 THEN d / t END AS avg_fraud_rate,
       CASE WHEN t > 0 THEN printf('%.2f%%', round_even(d / t * 100 * 100, 0) / 100) END AS rate_text,
       format('{:,}', t) AS total_text, format('{:,}', d) AS detected_text
FROM s"""

STATS_DOCUMENT_SQL = _CURRENT + """,
daily AS (
  SELECT CAST(timestamp AS DATE) AS date,
         count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
  FROM cur WHERE timestamp IS NOT NULL GROUP BY 1
),
s AS (SELECT count(*) AS t, count(*) FILTER (WHERE is_fraud = 1) AS d FROM cur)
SELECT (SELECT list(date ORDER BY date) FROM daily) AS date,
       (SELECT list(fraud_rate ORDER BY date) FROM daily) AS fraud_rate,
       CASE WHEN t > 0 THEN d / t END AS avg_fraud_rate,
       t AS total_transactions, d AS detected_fraud
FROM s"""

HOURLY_FRAUD_PROFILE_SQL = _CURRENT + """
SELECT hour, is_weekend, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_cases,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM cur WHERE hour IS NOT NULL GROUP BY 1, 2"""

MERCHANT_FRAUD_TOP_K_SQL = _CURRENT + """,
m AS (
  SELECT merchant_name, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds
  FROM cur WHERE merchant_name <> 'unknown' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY frauds DESC, transactions DESC, merchant_name) AS INTEGER) AS rank,
       merchant_name, transactions, frauds, frauds / transactions AS fraud_rate
FROM m ORDER BY rank LIMIT 20"""

CATEGORY_PARTITION_SKEW_SQL = _CURRENT + """,
g AS (SELECT merchant_category, is_fraud, count(*) AS rows FROM cur GROUP BY 1, 2)
SELECT merchant_category, is_fraud, rows, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, merchant_category, is_fraud NULLS LAST) AS INTEGER) AS rank
FROM g"""

COUNTRY_TEXT_VARIANTS_SQL = f"""
WITH c AS (
  SELECT merchant_country, lower({_TRIM.format(x='merchant_country')}) AS normal_form FROM card_txns
  WHERE merchant_country IS NOT NULL
), s AS (
  SELECT normal_form, merchant_country, count(*) AS n,
         count(*) FILTER (WHERE merchant_country IN {_COUNTRIES}) AS f
  FROM c WHERE normal_form <> '' GROUP BY 1, 2
)
SELECT normal_form, list_sort(list(merchant_country)) AS variants, sum(n)::BIGINT AS rows,
       sum(f)::BIGINT AS flagged_rows
FROM s GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH g AS (
  SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
         timezone('UTC', min(ingested_at)) AS first_arrival,
         timezone('UTC', max(ingested_at)) AS last_arrival
  FROM card_txns GROUP BY 1 HAVING count(*) > 1
), body AS (
  SELECT DISTINCT transaction_id, timestamp, amount, merchant_category, card_number, cardholder_name,
         cardholder_address, merchant_name, merchant_city, merchant_country, transaction_type,
         device_type, ip_address, is_fraud, hour, day_of_week, month, is_weekend, is_night
  FROM card_txns
), whole AS (SELECT DISTINCT * FROM card_txns)
SELECT g.transaction_id, copies, files, first_arrival, last_arrival,
       (SELECT count(*) FROM body b WHERE b.transaction_id = g.transaction_id) > 1 AS conflicting,
       copies - (SELECT count(*) FROM whole w WHERE w.transaction_id = g.transaction_id) AS exact_copies
FROM g"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS (SELECT {_ts('timestamp')} AS ts, {_utc('ingested_at')} AS arr FROM card_txns),
d AS (SELECT ts, (epoch_us(arr) - epoch_us(ts)) AS delay FROM p WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 86400000000) AS late_1d,
       count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_7d,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1"""

CALENDAR_MISMATCH_AUDIT_SQL = f"""
WITH p AS (
  SELECT transaction_id, {_utc('ingested_at')} AS ingested_at, {_ts('timestamp')} AS ts,
         hour, day_of_week, month, is_weekend, is_night FROM card_txns
), c AS (
  SELECT *, list_filter([
      CASE WHEN hour <> hour(ts) THEN 'hour' END,
      CASE WHEN day_of_week <> isodow(ts) - 1 THEN 'day_of_week' END,
      CASE WHEN month <> month(ts) THEN 'month' END,
      CASE WHEN is_weekend <> (CASE WHEN isodow(ts) - 1 IN (5, 6) THEN 1 ELSE 0 END) THEN 'is_weekend' END,
      CASE WHEN is_night <> (CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END) THEN 'is_night' END
    ], lambda x: x IS NOT NULL) AS mismatched
  FROM p
  WHERE ts IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
    AND is_weekend IS NOT NULL AND is_night IS NOT NULL
)
SELECT transaction_id, ingested_at, ts AS timestamp, mismatched,
       CASE WHEN dayofweek(ts) + 1 IN (6, 7) THEN 1 ELSE 0 END AS etl_weekend
FROM c WHERE len(mismatched) > 0"""

DATASET_SUMMARY_SQL = """
SELECT source_file, count(*) AS rows, 21 AS columns, count(is_fraud) AS labelled,
       round_even(avg(is_fraud) * 10000, 0) / 10000 AS fraud_ratio
FROM card_txns GROUP BY 1"""

QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT transaction_id, {_utc('ingested_at')} AS ingested_at, list_filter([
      CASE WHEN timestamp IS NOT NULL AND {_ts('timestamp')} IS NULL THEN 'timestamp' END,
      CASE WHEN timestamp IS NULL THEN 'timestamp_missing' END,
      CASE WHEN amount IS NOT NULL AND {_amount('amount')} IS NULL THEN 'amount' END,
      CASE WHEN amount IS NULL THEN 'amount_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM card_txns
)
SELECT transaction_id, ingested_at, len(reasons) > 0 AS quarantined, reasons FROM r"""

UPSERT_PROCESSED_TRANSACTIONS_SQL = CLEAN_TRANSACTIONS_SQL

PREPARE_FEATURES_ETL_SQL = CLEAN_TRANSACTIONS_SQL

PARQUET_PARTITIONED_SINK_SQL = CLEAN_TRANSACTIONS_SQL

PARQUET_SCAN_SQL = CLEAN_TRANSACTIONS_SQL + " WHERE merchant_category IN ('retail', 'food')"

PUBLISH_FRAUD_STATS_SQL = STATS_DOCUMENT_SQL

# The raw rows as text: what the CSV files read back to.
CSV_SINK_SQL = """
SELECT transaction_id, timestamp, amount, merchant_category, card_number, cardholder_name,
       cardholder_address, merchant_name, merchant_city, merchant_country, transaction_type,
       device_type, ip_address, CAST(is_fraud AS VARCHAR) AS is_fraud,
       CAST(hour AS VARCHAR) AS hour, CAST(day_of_week AS VARCHAR) AS day_of_week,
       CAST(month AS VARCHAR) AS month, CAST(is_weekend AS VARCHAR) AS is_weekend,
       CAST(is_night AS VARCHAR) AS is_night
FROM card_txns"""

# Scoring-request bodies.  DuckDB's json_type reports the JSON token type.
_REQ = """req0 AS (
  SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM score_requests
), req AS (
  SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS is_object FROM req0
)"""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _req_str(name: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '$.{name}') END")


VALIDATE_REQUESTS_SQL = f"""WITH {_REQ},
v AS (
  SELECT request_id, received_at, CASE WHEN NOT is_object THEN ['malformed'] ELSE list_filter([
      CASE WHEN coalesce(json_type(body, '$.amount') IN {_NUM}
                AND CAST(json_extract(body, '$.amount') AS DOUBLE) BETWEEN 0 AND 100000, false)
           THEN NULL ELSE 'amount' END,
      CASE WHEN coalesce(({_req_str('merchant_category')}) IN ('retail', 'food', 'travel', 'entertainment', 'utilities'), false)
           THEN NULL ELSE 'merchant_category' END,
      CASE WHEN coalesce(({_req_str('transaction_type')}) IN ('online', 'in_store', 'atm'), false)
           THEN NULL ELSE 'transaction_type' END,
      CASE WHEN coalesce(({_req_str('device_type')}) IN ('mobile', 'desktop', 'pos_terminal', 'atm'), false)
           THEN NULL ELSE 'device_type' END], lambda x: x IS NOT NULL) END AS violations
  FROM req
)
SELECT request_id, timezone('UTC', received_at) AS received_at, len(violations) = 0 AS is_valid, violations FROM v"""

REQUEST_FEATURES_SQL = f"""WITH {_REQ},
f AS (
  SELECT request_id,
         CASE WHEN json_type(body, '$.amount') IN {_NUM} THEN CAST(json_extract(body, '$.amount') AS DOUBLE) END AS amount,
         {_req_str('merchant_category')} AS merchant_category,
         {_req_str('transaction_type')} AS transaction_type,
         {_req_str('device_type')} AS device_type,
         {_req_str('merchant_country')} AS merchant_country,
         {_ts(_req_str('timestamp'))} AS ts
  FROM req WHERE is_object
)
SELECT request_id, amount, merchant_category, transaction_type, device_type, merchant_country,
       ts AS timestamp, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN isodow(ts) - 1 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN merchant_country IN {_COUNTRIES} THEN 1 ELSE 0 END AS is_high_risk_country,
       CASE WHEN transaction_type = 'online' THEN 1 ELSE 0 END AS is_online_transaction,
       CASE WHEN device_type = 'mobile' THEN 1 ELSE 0 END AS is_mobile_device
FROM f"""


def _int_field_check(name: str, expected: str) -> str:
    return (f"CASE WHEN coalesce(json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"AND CAST(json_extract(body, '$.{name}') AS BIGINT) = {expected}, false) "
            f"THEN NULL ELSE '{name}' END")


REQUEST_CLOCK_CONSISTENCY_SQL = f"""WITH one AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
), p AS (
  SELECT request_id, body, {_ts(_req_str('timestamp'))} AS ts
  FROM (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM one)
  WHERE json_type(body) = 'OBJECT'
), m AS (
  SELECT request_id, ts, list_filter([
    {_int_field_check('hour', 'hour(ts)')},
    {_int_field_check('day_of_week', 'isodow(ts) - 1')},
    {_int_field_check('month', 'month(ts)')},
    {_int_field_check('is_weekend', "CASE WHEN isodow(ts) - 1 IN (5, 6) THEN 1 ELSE 0 END")},
    {_int_field_check('is_night', "CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END")}
  ], lambda x: x IS NOT NULL) AS mismatched
  FROM p WHERE ts IS NOT NULL
)
SELECT request_id, ts AS timestamp, mismatched FROM m WHERE len(mismatched) > 0"""

# Response bodies; a bare NaN number token is accepted as a number.
_NAN_BODY = r"^\s*\{\s*\"predicted_probability\"\s*:\s*NaN\s*\}\s*$"

_DECODED = f"""res AS (
  SELECT request_id, responded_at, status_code, regexp_matches(body, '{_NAN_BODY}') AS is_nan,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM score_responses
), dec AS (
  SELECT request_id, timezone('UTC', responded_at) AS responded_at, status_code,
    CASE WHEN is_nan THEN 'nan'
         WHEN NOT coalesce(json_type(body) = 'OBJECT', false) THEN 'malformed'
         WHEN json_type(body, '$.predicted_probability') IS NULL THEN 'missing_key'
         WHEN json_type(body, '$.predicted_probability') NOT IN {_NUM} THEN 'not_number'
    END AS state, body
  FROM res
), decoded AS (
  SELECT request_id, responded_at, status_code,
    CASE WHEN state = 'nan' THEN CAST('NaN' AS DOUBLE)
         WHEN state IS NULL THEN CAST(json_extract(body, '$.predicted_probability') AS DOUBLE) END AS probability,
    CASE WHEN state <> 'nan' THEN state END AS error
  FROM dec
)"""

RESPONSE_JSON_DECODE_SQL = f"WITH {_DECODED} SELECT * FROM decoded"

RISK_LABEL_SQL = f"""WITH {_DECODED}
SELECT request_id, responded_at, probability,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability > 0.5 THEN 'high' ELSE 'low' END AS risk_label,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS is_flagged
FROM decoded"""

RISK_SCORE_SQL = f"""WITH {_DECODED}
SELECT request_id, probability,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE probability * 100 END AS score,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
       ELSE printf('%.2f%%', round_even(probability * 100 * 100, 0) / 100) END AS percent_text
FROM decoded"""

ENDPOINT_DAILY_HEALTH_SQL = f"""WITH {_DECODED},
u AS (SELECT *, coalesce(probability IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1, false) AS usable FROM decoded)
SELECT CAST(responded_at AS DATE) AS date, count(*) AS responses,
       count(*) FILTER (WHERE status_code <> 200) AS non_200,
       count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE usable AND probability > 0.5) AS flagged_high,
       count(*) FILTER (WHERE usable) / count(*) AS usable_share
FROM u GROUP BY 1"""

REQUEST_RESPONSE_MATCH_SQL = """
WITH q AS (SELECT request_id, min(received_at) AS first_received FROM score_requests GROUP BY 1),
r AS (
  SELECT request_id, count(*) AS responses, min(responded_at) AS first_responded,
         arg_min(status_code, (responded_at, status_code)) AS first_status
  FROM score_responses GROUP BY 1
)
SELECT q.request_id, timezone('UTC', first_received) AS first_received, coalesce(responses, 0) AS responses,
       timezone('UTC', first_responded) AS first_responded,
       (epoch_us(first_responded) - epoch_us(first_received)) / 1000.0 AS latency_ms,
       first_status
FROM q LEFT JOIN r USING (request_id)"""

_STATS = """s0 AS (
  SELECT snapshot_id, published_at, CASE WHEN json_valid(body) THEN body END AS body FROM stats_snapshots
), s AS (
  SELECT snapshot_id, published_at, body, coalesce(json_type(body) = 'OBJECT', false) AS valid FROM s0
)"""


def _stats_num(name: str, typ: str) -> str:
    return (f"CASE WHEN valid AND json_type(body, '$.{name}') IN {_NUM} "
            f"THEN CAST(json_extract(body, '$.{name}') AS {typ}) END")


STATS_JSON_SCAN_SQL = f"""WITH {_STATS},
l AS (
  SELECT *, CASE WHEN valid AND json_type(body, '$.date') = 'ARRAY' THEN CAST(json_array_length(body, '$.date') AS INTEGER) END AS dates,
         CASE WHEN valid AND json_type(body, '$.fraud_rate') = 'ARRAY' THEN CAST(json_array_length(body, '$.fraud_rate') AS INTEGER) END AS rates
  FROM s
)
SELECT snapshot_id, timezone('UTC', published_at) AS published_at, valid,
       {_stats_num('avg_fraud_rate', 'DOUBLE')} AS avg_fraud_rate,
       {_stats_num('total_transactions', 'BIGINT')} AS total_transactions,
       {_stats_num('detected_fraud', 'BIGINT')} AS detected_fraud,
       dates, rates, coalesce(dates = rates, false) AS aligned
FROM l"""

_LOADED = f"""{_STATS},
pos AS (
  SELECT s.*, CAST(i AS INTEGER) AS position FROM s,
  LATERAL (SELECT unnest(range(CASE WHEN valid AND json_type(body, '$.date') = 'ARRAY'
                                    THEN CAST(json_array_length(body, '$.date') AS BIGINT) ELSE 0 END)) AS i)
), pts AS (
  SELECT snapshot_id, published_at, position,
    CASE WHEN json_type(body, '$.date[' || position || ']') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(body, '$.date[' || position || ']'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN TRY_CAST(json_extract_string(body, '$.date[' || position || ']') AS DATE) END AS day,
    CASE WHEN json_type(body, '$.fraud_rate[' || position || ']') IN {_NUM}
         THEN CAST(json_extract(body, '$.fraud_rate[' || position || ']') AS DOUBLE) END AS fraud_rate,
    {_stats_num('avg_fraud_rate', 'DOUBLE')} AS avg_fraud_rate,
    {_stats_num('total_transactions', 'BIGINT')} AS total_transactions,
    {_stats_num('detected_fraud', 'BIGINT')} AS detected_fraud,
    false AS error
  FROM pos
), loaded AS (
  SELECT * FROM pts
  UNION ALL
  SELECT snapshot_id, published_at, NULL, NULL, NULL, NULL, NULL, NULL, true FROM s WHERE NOT valid
)"""

LOAD_FRAUD_STATS_SQL = f"""WITH {_LOADED}
SELECT snapshot_id, position, day, fraud_rate, avg_fraud_rate, total_transactions, detected_fraud, error
FROM loaded"""

STATS_HISTORY_MERGE_SQL = f"""WITH {_LOADED},
u AS (SELECT * FROM loaded WHERE day IS NOT NULL AND fraud_rate IS NOT NULL AND NOT isnan(fraud_rate))
SELECT day, arg_max(fraud_rate, (published_at, snapshot_id, -position)) AS fraud_rate,
       arg_max(snapshot_id, (published_at, snapshot_id, -position)) AS snapshot_id,
       count(DISTINCT snapshot_id) AS documents
FROM u GROUP BY day"""

QUALITY_AUDIT_COLUMNS = [
    "transaction_id", "timestamp", "amount", "merchant_category", "card_number",
    "cardholder_name", "cardholder_address", "merchant_name", "merchant_city",
    "merchant_country", "transaction_type", "device_type", "ip_address", "is_fraud", "hour",
    "day_of_week", "month", "is_weekend", "is_night", "source_file", "ingested_at",
]

QUALITY_AUDIT_SQL = "\nUNION ALL\n".join(
    ["SELECT 'row_count' AS check, CAST(count(*) AS DOUBLE) AS value, count(*) > 0 AS passed FROM card_txns",
     "SELECT 'columns_present', 19.0, true"]
    + [f"SELECT 'missing:{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE), "
       f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM card_txns" for c in QUALITY_AUDIT_COLUMNS]
    + [f"SELECT 'missing_amount_text', CAST(count(*) FILTER (WHERE {_amount('amount')} IS NULL) AS DOUBLE), "
       f"count(*) FILTER (WHERE {_amount('amount')} IS NULL) = 0 FROM card_txns",
       "SELECT 'repeated_ids', CAST(count(*) - count(DISTINCT transaction_id) AS DOUBLE), "
       "count(*) = count(DISTINCT transaction_id) FROM card_txns",
       "SELECT 'fraud_ratio', avg(is_fraud), coalesce(abs(avg(is_fraud) - 0.01) <= 0.01, false) FROM card_txns"])

# Exact tie-aware AUC of the fixed arithmetic score over the current table.
_AUC_ROWS = _CURRENT + """,
r AS (
  SELECT is_fraud AS y, amount_log + 2 * is_high_risk_country + is_online_transaction + is_mobile_device AS s
  FROM cur WHERE is_fraud IS NOT NULL AND amount_log IS NOT NULL
)"""

ROC_AUC_SQL = _AUC_ROWS + """,
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM r GROUP BY s),
c AS (SELECT s, p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
FROM c"""

BEST_CANDIDATE_SQL = _CURRENT + """,
r AS (
  SELECT is_fraud AS y, amount_log AS s1,
         CAST(is_high_risk_country + is_online_transaction + is_mobile_device AS DOUBLE) AS s2,
         amount_log + 2 * is_high_risk_country + is_online_transaction + is_mobile_device AS s3
  FROM cur WHERE is_fraud IS NOT NULL AND amount_log IS NOT NULL
), long AS (
  SELECT 1 AS candidate_id, y, s1 AS s FROM r UNION ALL
  SELECT 2, y, s2 FROM r UNION ALL SELECT 3, y, s3 FROM r
), g AS (
  SELECT candidate_id, s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
  FROM long GROUP BY 1, 2
), c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY candidate_id ORDER BY s
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
), a AS (
  SELECT candidate_id, sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) AS auc FROM c GROUP BY 1
)
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, auc FROM a ORDER BY auc DESC, candidate_id LIMIT 1"""

THRESHOLD_BREACH_ALERTS_SQL = _CURRENT + """,
d AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
  FROM cur WHERE timestamp IS NOT NULL GROUP BY 1
), b AS (
  SELECT d.date, d.fraud_rate, avg(p.fraud_rate) AS baseline, count(p.date) AS k
  FROM d JOIN d AS p ON p.date BETWEEN d.date - 7 AND d.date - 1
  GROUP BY d.date, d.fraud_rate
)
SELECT date, fraud_rate, baseline, fraud_rate / baseline AS ratio
FROM b WHERE k = 7 AND baseline > 0 AND fraud_rate > 2 * baseline"""

_PSI_BINS = {
    "merchant_category": "merchant_category",
    "transaction_type": "transaction_type",
    "device_type": "device_type",
    "is_high_risk_country": "CAST(is_high_risk_country AS VARCHAR)",
    "is_online_transaction": "CAST(is_online_transaction AS VARCHAR)",
    "is_mobile_device": "CAST(is_mobile_device AS VARCHAR)",
    "is_night": "CAST(is_night AS VARCHAR)",
    "amount_log": ("CASE WHEN amount_log IS NULL THEN NULL WHEN amount_log < 0 THEN 'lt0' "
                   "WHEN amount_log >= 8 THEN '8plus' ELSE CAST(CAST(floor(amount_log) AS BIGINT) AS VARCHAR) END"),
}

FEATURE_PSI_DRIFT_SQL = _CURRENT + """,
p AS (
  SELECT *, CASE WHEN timestamp >= TIMESTAMP '2025-10-01' AND timestamp < TIMESTAMP '2025-11-01' THEN 'e'
                 WHEN timestamp >= TIMESTAMP '2025-11-01' AND timestamp < TIMESTAMP '2025-12-01' THEN 'a' END AS period
  FROM cur WHERE timestamp IS NOT NULL
), long AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS feature, {expr} AS bin, period FROM p WHERE period IS NOT NULL"
    for name, expr in _PSI_BINS.items()) + """
), tot AS (SELECT period, count(*) / 8 AS n FROM long GROUP BY period),
c AS (
  SELECT feature, bin, count(*) FILTER (WHERE period = 'e') AS ce, count(*) FILTER (WHERE period = 'a') AS ca
  FROM long GROUP BY feature, bin
), s AS (
  SELECT feature, bin,
         CASE WHEN ce = 0 THEN 0.0001 ELSE ce / (SELECT n FROM tot WHERE period = 'e') END AS e,
         CASE WHEN ca = 0 THEN 0.0001 ELSE ca / (SELECT n FROM tot WHERE period = 'a') END AS a
  FROM c
)
SELECT feature, CAST(count(*) AS INTEGER) AS bins, sum((a - e) * ln(a / e)) AS psi,
       sum((a - e) * ln(a / e)) > 0.2 AS drifted
FROM s GROUP BY feature"""


# Cards of the current table: event time and card number without spaces.
_CARDS = f"""WITH c0 AS (
  SELECT transaction_id, {_ts('timestamp')} AS ts, {_filled('amount')} AS amount, is_fraud,
         coalesce(merchant_name, 'unknown') AS merchant_name, nullif(replace(card_number, ' ', ''), '') AS card
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)"""

CARD_VELOCITY_SQL = _CARDS + """
SELECT a.transaction_id, count(b.ts) FILTER (b.ts >= a.ts - INTERVAL 24 HOUR) AS count_24h,
  coalesce(sum(b.amount) FILTER (b.amount > 0 AND b.ts >= a.ts - INTERVAL 24 HOUR), 0.0) AS spend_24h,
  (epoch_us(any_value(a.ts)) - epoch_us(max(b.ts))) / 1e6 AS seconds_since_last,
  coalesce(max(CASE WHEN b.merchant_name = a.merchant_name AND a.merchant_name <> 'unknown' THEN 1 ELSE 0 END), 0)
    AS known_merchant
FROM c0 a LEFT JOIN c0 b ON a.card = b.card AND b.ts < a.ts
GROUP BY a.transaction_id"""

COMPROMISED_MERCHANTS_SQL = _CARDS + """,
k AS (SELECT * FROM c0 WHERE card IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT card, min(ts) FILTER (is_fraud = 1) AS fraud FROM k GROUP BY card),
u AS (SELECT merchant_name, card, min(ts) AS used FROM k WHERE merchant_name <> 'unknown' GROUP BY ALL),
m AS (SELECT merchant_name, count(*) AS cards, count(*) FILTER (fraud > used) AS victims, count(fraud) AS hit
      FROM u JOIN f USING (card) GROUP BY merchant_name)
SELECT merchant_name, cards, victims, victims / cards AS victim_share,
  ((SELECT count(fraud) FROM f) - hit) / nullif((SELECT count(*) FROM f) - cards, 0) AS other_share
FROM m"""


def _monitored(name: str) -> str:
    text = name in ("merchant_category", "transaction_type", "device_type", "merchant_country")
    kind = f"json_type(body, '$.{name}')"
    right = f"{kind} = 'VARCHAR'" if text else f"{kind} IN {_NUM}"
    value = f"json_extract_string(body, '$.{name}')" if text else f"TRY_CAST(json_extract(body, '$.{name}') AS DOUBLE)"
    met = (f"{value} BETWEEN (SELECT min(amount) FROM cur) AND (SELECT max(amount) FROM cur)" if name == "amount"
           else f"{value} IN (SELECT {name} FROM cur WHERE {name} IS NOT NULL)")
    return f"""SELECT '{name}' AS field, count(*) AS requests,
  count(*) FILTER (coalesce({kind}, 'NULL') = 'NULL') AS missing,
  count(*) FILTER ({kind} <> 'NULL' AND NOT {right}) AS wrong_type,
  count(*) FILTER ({right} AND NOT coalesce({met}, false)) AS unseen,
  count(*) FILTER ({right} AND NOT coalesce({met}, false)) / count(*) AS unseen_share
FROM req WHERE is_object HAVING count(*) > 0"""


ENDPOINT_INPUTS_SQL = _CURRENT + f", {_REQ}\n" + "\nUNION ALL\n".join(map(_monitored, (
    "amount", "merchant_category", "transaction_type", "device_type", "merchant_country", "hour", "day_of_week",
    "month", "is_weekend", "is_night", "is_high_risk_country", "is_online_transaction", "is_mobile_device")))

SERVED_QUALITY_SQL = f"""WITH {_DECODED},
r AS (SELECT request_id, min(received_at) AS t FROM score_requests GROUP BY 1),
a AS (SELECT request_id, probability AS p FROM decoded WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY responded_at, probability DESC) = 1),
o AS (SELECT request_id, is_fraud AS y FROM request_outcomes
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC) = 1),
j AS (SELECT CAST(date_trunc('week', timezone('UTC', t)) AS DATE) AS week, p, y FROM r LEFT JOIN a USING (request_id)
      LEFT JOIN o USING (request_id)),
w AS (SELECT week, count(*) AS requests, count(p) AS scored, count(*) FILTER (p IS NOT NULL AND y IS NOT NULL) AS labelled,
  count(*) FILTER (p IS NOT NULL AND y = 1) AS frauds, count(*) FILTER (p > 0.5 AND y = 1) AS tp,
  count(*) FILTER (p > 0.5 AND y = 0) AS fp, count(*) FILTER (p <= 0.5 AND y = 1) AS fn FROM j GROUP BY week),
q AS (SELECT f.week, avg(CASE WHEN f.p > g.p THEN 1.0 WHEN f.p = g.p THEN 0.5 ELSE 0.0 END) AS auc
      FROM j f JOIN j g ON f.week = g.week AND f.y = 1 AND g.y = 0 AND f.p IS NOT NULL AND g.p IS NOT NULL GROUP BY f.week)
SELECT week, requests, scored, labelled, frauds, auc, tp, fp, fn FROM w LEFT JOIN q USING (week)"""

# Every date's table is rebuilt from all rows that had arrived by then.
RESTATEMENT_HISTORY_SQL = f"""WITH c AS (
  SELECT transaction_id, ingested_at, CAST(timezone('UTC', ingested_at) AS DATE) AS arrived,
         CAST({_ts('timestamp')} AS DATE) AS day, is_fraud FROM card_txns
), dates AS (SELECT arrived AS as_of, lag(arrived) OVER (ORDER BY arrived) AS before FROM (SELECT DISTINCT arrived FROM c)),
firsts AS (SELECT transaction_id, min(arrived) AS first FROM c GROUP BY 1),
ids AS (SELECT arrived AS as_of, count(DISTINCT transaction_id) FILTER (first = arrived) AS new_ids,
        count(DISTINCT transaction_id) FILTER (first < arrived) AS updated_ids FROM c JOIN firsts USING (transaction_id) GROUP BY 1),
seen AS (SELECT as_of, day, is_fraud FROM dates JOIN c ON arrived <= as_of
         QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY ingested_at DESC) = 1),
daily AS (SELECT as_of, day, count(*) AS n, count(*) FILTER (is_fraud = 1) AS f FROM seen GROUP BY ALL),
docs AS (SELECT as_of, sum(n) AS total, sum(f) AS detected, count(day) AS series_days FROM daily GROUP BY as_of),
moved AS (SELECT dates.as_of, count(*) AS restated_days
          FROM dates JOIN daily old ON old.as_of = dates.before AND old.day IS NOT NULL
          LEFT JOIN daily new ON new.as_of = dates.as_of AND new.day = old.day
          WHERE new.n IS NULL OR new.f / new.n <> old.f / old.n GROUP BY 1)
SELECT as_of, new_ids, updated_ids, CAST(total AS BIGINT) AS total_transactions, CAST(detected AS BIGINT) AS detected_fraud,
  detected / total AS avg_fraud_rate, series_days, coalesce(restated_days, 0) AS restated_days
FROM docs JOIN ids USING (as_of) LEFT JOIN moved USING (as_of)"""
