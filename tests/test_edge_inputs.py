"""Inputs at the edge of what the jobs accept; all values are made up for the tests."""

import csv
import datetime as dt
import io

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from txnrisk.functions import json as J
from txnrisk.models import train
from txnrisk.models.features import FeatureSettings
from txnrisk.operators.metrics import auc_table
from txnrisk.operators.responses import decode_responses
from txnrisk.operators.stats import load_fraud_stats
from txnrisk.plans import etl
from txnrisk.plans.history import merge_published
from txnrisk.schemas import PROCESSED_SCHEMA
from txnrisk.sources.csv import read_raw, write_raw
from txnrisk.sources.parquet import read_processed, upsert_processed, write_processed


def processed(spark, *rows):
    """Feature rows with an id, a category and a label."""
    names = PROCESSED_SCHEMA.fieldNames()
    return spark.createDataFrame(
        [tuple({"transaction_id": i, "merchant_category": c, "is_fraud": 0}.get(n) for n in names) for i, c in rows],
        PROCESSED_SCHEMA)


def test_empty_category_survives_write_read_and_upsert(spark, tmp_path):
    path = str(tmp_path / "table")
    write_processed(processed(spark, ("X", ""), ("Z", "food")), path)
    upsert_processed(spark, processed(spark, ("Y", "")), path)
    rows = {(r.transaction_id, r.merchant_category) for r in read_processed(spark, path).collect()}
    assert rows == {("X", ""), ("Y", ""), ("Z", "food")}
    assert read_processed(spark, path, categories=[""]).count() == 2


def test_wide_csv_files_bind_by_header(spark, tmp_path):
    folder = tmp_path / "a folder+1" / "day one"
    folder.mkdir(parents=True)
    names = [f"extra{i}" for i in range(38)] + ["amount", "transaction_id"]
    with open(folder / "drop 1.csv", "w", newline="") as out:
        csv.writer(out).writerows([names, [str(i) for i in range(40)], ["a,b", 'q"q'] + ["x\ny"] * 38])
    rows = read_raw(spark, str(tmp_path / "a folder+1"), ["transaction_id", "amount", "extra0", "extra1"]).collect()
    assert sorted(tuple(r) for r in rows) == [("day one/drop 1.csv", "39", "38", "0", "1"),
                                              ("day one/drop 1.csv", "x\ny", "x\ny", "a,b", 'q"q')]


def test_days_without_a_rate_are_kept(spark):
    """A made-up document that lists two days and one rate."""
    body = '{"date": ["2025-10-01", "2025-10-02"], "fraud_rate": [0.5]}'
    docs = spark.createDataFrame([(1, dt.datetime(2025, 10, 3), body)], "snapshot_id bigint, published_at timestamp, body string")
    rows = load_fraud_stats(docs).orderBy("position").collect()
    assert [(r.day, r.fraud_rate, r.error) for r in rows] == [
        (dt.date(2025, 10, 1), 0.5, False), (dt.date(2025, 10, 2), None, False)]


def test_only_whole_json_values_are_read(spark):
    bodies = {'{"predicted_probability": 0.5}': None, ' {"predicted_probability": 0.5} ': None,
              '{"predicted_probability": NaN}': None, '{"predicted_probability": 0.5} trailing': "malformed",
              '{"predicted_probability": 0.5}{"a": 1}': "malformed", "{'predicted_probability': 0.5}": "malformed",
              '{"predicted_probability": 0.5}, {}': "malformed", '{"predicted_probability": NaN} x': "malformed",
              '{"a": 1, "a": 2}': "malformed", '{"predicted_probability": 0.5}] x': "malformed"}
    rows = decode_responses(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r.body: r.error for r in rows} == bodies
    assert J.with_json(spark.range(1), F.lit(None).cast("string"), "v").first()["v"] is None


def test_trees_take_any_number_of_categories(spark):
    base = {"amount": "double", "merchant_category": "string", "transaction_type": "string", "device_type": "string",
            "merchant_country": "string", "timestamp": "timestamp", "is_fraud": "int"}
    rows = [(float(i), f"category {i % 40}", "online", "mobile", "USA", dt.datetime(2025, 1, 1), i % 2)
            for i in range(160)]
    df = spark.createDataFrame(rows, ", ".join(map(" ".join, base.items())))
    candidate = train.Candidate(1, "trees", train.boosted_trees(1, 2), one_hot=False)
    assert train.fit(df, FeatureSettings(), candidate) is not None


def test_auc_of_no_rows_is_one_row(spark):
    rows = auc_table(spark.createDataFrame([], "p double, y int"), "p", "y").collect()
    assert [(r.positives, r.negatives, r.auc) for r in rows] == [(0, 0, None)]


def test_written_csv_quotes_edge_white_space(spark, tmp_path):
    rows = [("a", " edge "), ("b", 'q"q, x\ny'), ("c", None), ("d", ""), ("é", "tab\t")]
    path = tmp_path / "out"
    write_raw(spark.createDataFrame(rows, "transaction_id string, amount string").repartition(3), str(path))
    texts = [f.read_text(encoding="utf-8") for f in path.glob("part-*") if f.stat().st_size]
    assert all(t.startswith("transaction_id,amount\n") for t in texts) and '" edge "' in "".join(texts)
    by_module = [tuple(r) for t in texts for r in list(csv.reader(io.StringIO(t, newline="")))[1:]]
    assert sorted(by_module) == sorted((i, v or "") for i, v in rows)
    back = read_raw(spark, str(path), ["transaction_id", "amount"]).drop("source_path").collect()
    assert {tuple(r) for r in back} == set(rows) and len(back) == len(rows)


def test_new_documents_merge_into_a_stored_history(spark, tmp_path):
    # Made-up statistics documents.
    def published(i, day, rate):
        return (f"s{i}", dt.datetime(2025, 1, i), f'{{"date": ["2025-01-{day:02d}"], "fraud_rate": [{rate}]}}')
    schema, root = "snapshot_id string, published_at timestamp, body string", str(tmp_path / "history")
    one, two = published(1, 1, 0.1), published(2, 1, 0.2)
    merge_published(spark, spark.createDataFrame([one], schema), root)
    for _ in range(2):
        rows = merge_published(spark, spark.createDataFrame([one, two, published(3, 2, 0.3)], schema), root).collect()
        assert sorted((r.day.day, r.fraud_rate, r.snapshot_id, r.documents) for r in rows) == [
            (1, 0.2, "s2", 2), (2, 0.3, "s3", 1)]


def test_history_skips_days_without_a_rate(spark, tmp_path):
    """Two made-up documents; the later one lists a day without its rate."""
    docs = [(1, dt.datetime(2025, 1, 3), '{"date": ["2025-01-01", "2025-01-02"], "fraud_rate": [0.1, 0.2]}'),
            (2, dt.datetime(2025, 1, 4), '{"date": ["2025-01-01", "2025-01-02"], "fraud_rate": [0.3]}')]
    rows = merge_published(spark, spark.createDataFrame(
        docs, "snapshot_id bigint, published_at timestamp, body string"), str(tmp_path / "history")).collect()
    assert sorted((r.day.day, r.fraud_rate, r.snapshot_id, r.documents) for r in rows) == [(1, 0.3, 2, 2), (2, 0.2, 1, 1)]


def test_outputs_have_a_stable_place_and_refuse_to_replace(spark, sf0001, tmp_path):
    for job in (etl.prepare_features_etl, etl.publish_fraud_stats):
        out = str(tmp_path / job.__name__)
        rows = job(spark, sf0001, out=out).count()
        with pytest.raises(AnalysisException):
            job(spark, sf0001, out=out)
        assert job(spark, sf0001, out=out, mode="overwrite").count() == rows > 0
