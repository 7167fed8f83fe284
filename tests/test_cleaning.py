"""Hand-worked cleaning and aggregation cases (made-up orders)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.operators import cleaning, marts, quality, reviews
from tests.helpers import bronze_rows, ts


def silver_of(spark, rows):
    return {r.order_id: r for r in cleaning.clean_orders(bronze_rows(spark, rows)).collect()}


def test_later_load_wins_even_with_earlier_event_time(spark):
    out = silver_of(spark, [
        dict(event_id="e1", order_id="A", event_timestamp=ts("2024-01-02T00:00:00"), ingestion_timestamp=ts("2024-01-02T01:00:00")),
        dict(event_id="e2", order_id="A", event_timestamp=ts("2024-01-01T00:00:00"), ingestion_timestamp=ts("2024-01-03T01:00:00")),
    ])
    assert out["A"].event_id == "e2"


def test_same_load_ties_break_on_event_time_then_event_id(spark):
    load = ts("2024-01-05T00:00:00")
    out = silver_of(spark, [
        dict(event_id="e1", order_id="A", event_timestamp=ts("2024-01-02T00:00:00"), ingestion_timestamp=load),
        dict(event_id="e2", order_id="A", event_timestamp=ts("2024-01-01T00:00:00"), ingestion_timestamp=load),
        dict(event_id="e3", order_id="B", event_timestamp=ts("2024-01-01T00:00:00"), ingestion_timestamp=load),
        dict(event_id="e4", order_id="B", event_timestamp=ts("2024-01-01T00:00:00"), ingestion_timestamp=load),
    ])
    assert out["A"].event_id == "e1" and out["B"].event_id == "e4"


def test_incomplete_newest_version_never_displaces_older(spark):
    out = silver_of(spark, [
        dict(event_id="e1", order_id="A", event_timestamp=ts("2024-01-01T00:00:00"), ingestion_timestamp=ts("2024-01-01T01:00:00")),
        dict(event_id="e2", order_id="A", event_timestamp=None, ingestion_timestamp=ts("2024-01-02T01:00:00")),
    ])
    assert out["A"].event_id == "e1"


def test_order_ids_compare_exactly(spark):
    t = ts("2024-01-01T00:00:00")
    out = silver_of(spark, [dict(event_id=f"e{i}", order_id=o, event_timestamp=t, ingestion_timestamp=t)
                            for i, o in enumerate(["A", " A", "", None])])
    assert sorted(out) == ["", " A", "A"]


def test_normalisation_and_utc_order_date(spark):
    out = silver_of(spark, [dict(
        event_id="e1", order_id="A", category="\t toys ", customer_city=" Oslo ", payment_method=" paypal\n",
        product_name="café mug", unit_price=float("nan"), total_amount=19.995,
        event_timestamp=dt.datetime.fromisoformat("2024-01-01T23:30:00-05:00"),
        ingestion_timestamp=ts("2024-01-03T00:00:00"),
    )])
    row = out["A"]
    assert (row.category, row.customer_city, row.payment_method, row.product_name) == ("TOYS", "Oslo", "PAYPAL", "CAFÉ MUG")
    assert row.unit_price is None and row.total_amount == Decimal("19.995000000")
    assert row.order_date == dt.date(2024, 1, 2)


def test_dimension_takes_independent_maxima(spark):
    t = ts("2024-01-01T00:00:00")
    silver = cleaning.clean_orders(bronze_rows(spark, [
        dict(event_id="e1", order_id="1", product_id="P", product_name="ZED", category="AUDIO", unit_price=10.0,
             quantity=4, event_timestamp=t, ingestion_timestamp=t),
        dict(event_id="e2", order_id="2", product_id="P", product_name="ACE", category="VIDEO", unit_price=20.0,
             quantity=1, event_timestamp=ts("2024-01-02T00:00:00"), ingestion_timestamp=t),
    ]))
    row = marts.build_product_dimension(silver).collect()[0]
    assert (row.product_name, row.category, row.avg_unit_price) == ("ZED", "VIDEO", Decimal("15.000000000"))
    assert row.first_seen_timestamp < row.last_updated_timestamp


def test_daily_sales_and_kpis(spark):
    t = ts("2024-01-01T10:00:00")
    rows = [
        dict(event_id="e1", order_id="1", customer_id="C", category="x", total_amount=1.00, rating=5,
             quantity=1, event_timestamp=t, ingestion_timestamp=t),
        dict(event_id="e2", order_id="2", customer_id="C", category="x", total_amount=1.01, rating=None,
             quantity=2, event_timestamp=t, ingestion_timestamp=t),
        dict(event_id="e3", order_id="3", customer_id=None, category="y", total_amount=2.00, rating=4,
             quantity=1, event_timestamp=t, ingestion_timestamp=t),
    ]
    facts = marts.build_order_facts(cleaning.clean_orders(bronze_rows(spark, rows)))
    kpis = {r.category: r for r in marts.executive_sales_kpis(marts.build_daily_sales(facts)).collect()}
    x, y = kpis["X"], kpis["Y"]
    assert (x.total_orders, x.unique_customers, x.total_units_sold) == (2, 1, 3)
    assert (x.total_revenue, x.avg_order_value, x.avg_customer_rating) == (Decimal("2.01"), Decimal("1.01"), 5.0)
    assert x.revenue_per_customer == Decimal("2.01")
    assert y.unique_customers == 0 and y.revenue_per_customer is None


def test_breakdown_counts_joined_rows_and_keeps_unscored(spark):
    t = ts("2024-01-01T10:00:00")
    facts = marts.build_order_facts(cleaning.clean_orders(bronze_rows(spark, [
        dict(event_id="e1", order_id="1", total_amount=10.0, event_timestamp=t, ingestion_timestamp=t),
        dict(event_id="e2", order_id="2", total_amount=5.0, event_timestamp=t, ingestion_timestamp=t),
    ])))
    scores = spark.createDataFrame(
        [("1", "POSITIVE", 0.95, "NORMAL", "r", "v")] * 2,
        "order_id string, ai_sentiment string, ai_confidence_score double, anomaly_flag string, "
        "anomaly_reason string, model_version string",
    )
    out = {r.ai_sentiment: r for r in reviews.sentiment_breakdown(facts, scores).collect()}
    assert out["POSITIVE"].total_orders == 2 and out["POSITIVE"].total_revenue == Decimal("20")
    assert out[None].total_orders == 1 and out[None].avg_ai_confidence is None


def test_unique_check_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "order_id string")
    assert [tuple(r) for r in quality.check_unique(df, "order_id").collect()] == [("a", 3)]
