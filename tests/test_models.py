"""Audit-trained models: at least as good as the rules on held-out audits, reproducible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.audits import latest_event_copies, rule_labels
from orderlake.plans import batch


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    sentiment = batch.review_sentiment_model(spark, sf001).checkpoint()
    risk = batch.suspicious_review_model(spark, sf001).checkpoint()
    audits = spark.read.parquet(f"{sf001}/review_audits.parquet").where(F.col("audit_id") % 5 == 0)
    rules = rule_labels(latest_event_copies(spark.read.parquet(f"{sf001}/raw_orders.parquet")))
    rows = audits.join(rules, "event_id").join(sentiment, "event_id").join(risk, "event_id").collect()
    return sentiment, risk, rows


def f1(rows, pred):
    tp = sum(1 for r in rows if r[pred] == "SUSPICIOUS" and r.risk_label == "SUSPICIOUS")
    fp = sum(1 for r in rows if r[pred] == "SUSPICIOUS" and r.risk_label != "SUSPICIOUS")
    fn = sum(1 for r in rows if r[pred] != "SUSPICIOUS" and r.risk_label == "SUSPICIOUS")
    return 0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn)


def test_one_prediction_per_event(spark, sf001, held_out):
    sentiment, risk, _ = held_out
    events = spark.read.parquet(f"{sf001}/raw_orders.parquet").select("event_id").distinct().count()
    assert sentiment.count() == events == sentiment.select("event_id").distinct().count()
    assert risk.count() == events
    assert {r[0] for r in sentiment.select("predicted_sentiment").distinct().collect()} <= {"POSITIVE", "NEGATIVE", "NEUTRAL"}


def test_sentiment_at_least_as_accurate_as_rules(held_out):
    _, _, rows = held_out
    model = sum(r.predicted_sentiment == r.sentiment_label for r in rows)
    rules = sum(r.ai_sentiment == r.sentiment_label for r in rows)
    assert model >= rules


def test_risk_f1_at_least_rules(held_out):
    _, _, rows = held_out
    assert f1(rows, "predicted_risk") >= f1(rows, "anomaly_flag")


def test_segments_cover_every_customer(spark, sf001):
    seg = batch.customer_segments(spark, sf001)
    facts = batch.build_order_facts(spark, sf001).where(F.col("customer_id").isNotNull())
    assert seg.count() == facts.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_segments_are_reproducible(spark, sf001):
    first = batch.customer_segments(spark, sf001).select("customer_id", "segment").collect()
    again = batch.customer_segments(spark, sf001).select("customer_id", "segment").collect()
    assert sorted(first) == sorted(again)
