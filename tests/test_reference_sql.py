"""Every deterministic job equals its reference SQL, run in DuckDB, at sf0.01 and on odd rows."""

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from txnrisk.plans import cleaning, dashboard, endpoint, etl, monitoring
from txnrisk.plans import reference_sql as ref

CASES = {
    "clean_transactions": (cleaning.clean_transactions, ref.CLEAN_TRANSACTIONS_SQL),
    "select_features": (cleaning.select_features, ref.SELECT_FEATURES_SQL),
    "dedup_transactions": (cleaning.dedup_transactions, ref.DEDUP_TRANSACTIONS_SQL),
    "parse_timestamp": (cleaning.parse_timestamp, ref.PARSE_TIMESTAMP_SQL),
    "fill_merchant_fields": (cleaning.fill_merchant_fields, ref.FILL_MERCHANT_FIELDS_SQL),
    "fill_amount": (cleaning.fill_amount, ref.FILL_AMOUNT_SQL),
    "feature_hour": (cleaning.feature_hour, ref.FEATURE_HOUR_SQL),
    "feature_day_of_week": (cleaning.feature_day_of_week, ref.FEATURE_DAY_OF_WEEK_SQL),
    "feature_month": (cleaning.feature_month, ref.FEATURE_MONTH_SQL),
    "feature_is_weekend": (cleaning.feature_is_weekend, ref.FEATURE_IS_WEEKEND_SQL),
    "feature_is_night": (cleaning.feature_is_night, ref.FEATURE_IS_NIGHT_SQL),
    "feature_amount_log": (cleaning.feature_amount_log, ref.FEATURE_AMOUNT_LOG_SQL),
    "round_amount": (cleaning.round_amount, ref.ROUND_AMOUNT_SQL),
    "feature_high_risk_country": (cleaning.feature_high_risk_country, ref.FEATURE_HIGH_RISK_COUNTRY_SQL),
    "feature_is_online": (cleaning.feature_is_online, ref.FEATURE_IS_ONLINE_SQL),
    "feature_is_mobile": (cleaning.feature_is_mobile, ref.FEATURE_IS_MOBILE_SQL),
    "duplicate_delivery_report": (cleaning.duplicate_delivery_report, ref.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_arrival_report": (cleaning.late_arrival_report, ref.LATE_ARRIVAL_REPORT_SQL),
    "calendar_mismatch_audit": (cleaning.calendar_mismatch_audit, ref.CALENDAR_MISMATCH_AUDIT_SQL),
    "country_text_variants": (cleaning.country_text_variants, ref.COUNTRY_TEXT_VARIANTS_SQL),
    "dataset_summary": (cleaning.dataset_summary, ref.DATASET_SUMMARY_SQL),
    "quality_audit": (cleaning.quality_audit, ref.QUALITY_AUDIT_SQL),
    "daily_fraud_rate": (dashboard.daily_fraud_rate, ref.DAILY_FRAUD_RATE_SQL),
    "fraud_summary": (dashboard.fraud_summary, ref.FRAUD_SUMMARY_SQL),
    "stats_document": (dashboard.stats_document, ref.STATS_DOCUMENT_SQL),
    "hourly_fraud_profile": (dashboard.hourly_fraud_profile, ref.HOURLY_FRAUD_PROFILE_SQL),
    "merchant_fraud_top_k": (dashboard.merchant_fraud_top_k, ref.MERCHANT_FRAUD_TOP_K_SQL),
    "category_partition_skew": (dashboard.category_partition_skew, ref.CATEGORY_PARTITION_SKEW_SQL),
    "validate_requests": (endpoint.validate_requests, ref.VALIDATE_REQUESTS_SQL),
    "request_features": (endpoint.request_features, ref.REQUEST_FEATURES_SQL),
    "request_clock_consistency": (endpoint.request_clock_consistency, ref.REQUEST_CLOCK_CONSISTENCY_SQL),
    "response_json_decode": (endpoint.response_json_decode, ref.RESPONSE_JSON_DECODE_SQL),
    "risk_label": (endpoint.risk_label, ref.RISK_LABEL_SQL),
    "risk_score": (endpoint.risk_score, ref.RISK_SCORE_SQL),
    "endpoint_daily_health": (endpoint.endpoint_daily_health, ref.ENDPOINT_DAILY_HEALTH_SQL),
    "request_response_match": (endpoint.request_response_match, ref.REQUEST_RESPONSE_MATCH_SQL),
    "stats_json_scan": (endpoint.stats_json_scan, ref.STATS_JSON_SCAN_SQL),
    "load_fraud_stats": (endpoint.load_fraud_stats, ref.LOAD_FRAUD_STATS_SQL),
    "stats_history_merge": (endpoint.stats_history_merge, ref.STATS_HISTORY_MERGE_SQL),
    "roc_auc": (monitoring.roc_auc, ref.ROC_AUC_SQL),
    "best_candidate": (monitoring.best_candidate, ref.BEST_CANDIDATE_SQL),
    "threshold_breach_alerts": (monitoring.threshold_breach_alerts, ref.THRESHOLD_BREACH_ALERTS_SQL),
    "feature_psi_drift": (monitoring.feature_psi_drift, ref.FEATURE_PSI_DRIFT_SQL),
    "quarantine_bad_transactions": (etl.quarantine_bad_transactions, ref.QUARANTINE_BAD_TRANSACTIONS_SQL),
    "prepare_features_etl": (etl.prepare_features_etl, ref.PREPARE_FEATURES_ETL_SQL),
    "parquet_partitioned_sink": (etl.parquet_partitioned_sink, ref.PARQUET_PARTITIONED_SINK_SQL),
    "parquet_scan": (etl.parquet_scan, ref.PARQUET_SCAN_SQL),
    "publish_fraud_stats": (etl.publish_fraud_stats, ref.PUBLISH_FRAUD_STATS_SQL),
    "csv_sink": (etl.csv_sink, ref.CSV_SINK_SQL),
    "upsert_processed_transactions": (etl.upsert_processed_transactions,
                                      ref.UPSERT_PROCESSED_TRANSACTIONS_SQL),
    "card_velocity_features": (monitoring.card_velocity_features, ref.CARD_VELOCITY_SQL),
    "compromised_merchant_search": (monitoring.compromised_merchant_search, ref.COMPROMISED_MERCHANTS_SQL),
    "endpoint_input_monitor": (monitoring.endpoint_input_monitor, ref.ENDPOINT_INPUTS_SQL),
    "served_model_quality": (monitoring.served_model_quality, ref.SERVED_QUALITY_SQL),
    "stats_restatement_history": (etl.stats_restatement_history, ref.RESTATEMENT_HISTORY_SQL),
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, cons, name, data):
    job, sql = CASES[name]
    folder, con = cons[data]
    got = spark_rows(job(spark, folder))
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}\n{diff(got, want)}"
    assert got == want, f"{name}:\n{diff(got, want)}"
