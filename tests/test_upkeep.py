"""Repairing quarantined lines and erasing customers, also when a run is cut short. All rows are made up for the tests."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from orderlake.plans import jobs, upkeep
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import append_bronze, replace_table
from tests.helpers import bronze_rows, ts

T1, T2, T3 = ts("2025-03-10T08:00:00"), ts("2025-03-10T09:00:00"), ts("2025-03-11T09:00:00")


@pytest.fixture
def quarantined(spark):
    """A lake whose quarantine holds lines with quoted numbers beside ones that can't be mended."""
    lines = [
        {"event_id": "e1", "order_id": "o1", "quantity": "2", "rating": " 4 ", "unit_price": "1.5e1", "total_amount": 30},
        {"event_id": "e1", "order_id": "o1", "quantity": "2", "rating": " 4 ", "unit_price": "1.5e1", "total_amount": 30},
        {"event_id": "e2", "quantity": "2.0"}, {"event_id": "e3", "quantity": "two"}, {"event_id": "e4", "quantity": "99999999999999999999"},
        {"event_id": "e5", "order_id": 7}, {"quantity": "2"}, {"event_id": "e6", "unit_price": "-0.5", "quantity": 1}, {"event_id": "e7", "unit_price": "01"},
        {"event_id": "e8", "quantity": 3},
    ]
    rows = [("f", i + 1, json.dumps(x), T1) for i, x in enumerate(lines)] + [("f", 20, '{"event_id": "e9", "quantity": "1"', T1), ("f", 21, " ", T1)]
    lake = Lake.fresh(spark, "test-upkeep")
    jobs.quarantine_event_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string, file_time timestamp"), lake, T1)
    return lake


def in_quarantine(spark, lake):
    return sorted(r.line_no for r in spark.read.parquet(lake.path("quarantine_event_lines")).collect())


def loaded(spark, lake):
    return sorted((r.event_id, r.ingestion_timestamp.day) for r in jobs.read_bronze_at(spark, lake).collect())


def test_only_quoted_numbers_are_mended(spark, quarantined):
    found = {r.line_no: r for r in upkeep.reload_quarantined_lines(spark, quarantined, T2).collect()}
    assert sorted(found) == [1, 2, 8] and in_quarantine(spark, quarantined) == [3, 4, 5, 6, 7, 9, 20]
    assert (found[1].quantity, found[1].rating, found[1].unit_price, found[1].total_amount, found[8].unit_price) == (2, 4, 15.0, 30.0, -0.5)
    assert loaded(spark, quarantined) == [("e1", 10), ("e1", 10), ("e6", 10), ("e8", 10)]
    assert upkeep.reload_quarantined_lines(spark, quarantined, T3).isEmpty() and len(loaded(spark, quarantined)) == 4


@pytest.mark.parametrize("stop_at", ["append_bronze", "replace_table"])
def test_next_run_finishes_an_interrupted_move(spark, quarantined, monkeypatch, stop_at):
    def stopped(*args, **kwargs):
        raise RuntimeError("cut short")

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, stop_at, stopped)
        with pytest.raises(RuntimeError, match="cut short"):
            upkeep.reload_quarantined_lines(spark, quarantined, T2)
    assert upkeep.reload_quarantined_lines(spark, quarantined, T3).isEmpty()
    assert in_quarantine(spark, quarantined) == [3, 4, 5, 6, 7, 9, 20]
    assert loaded(spark, quarantined) == [("e1", 10), ("e1", 10), ("e6", 10), ("e8", 10)]


@pytest.mark.parametrize("stop_at", [None, "write_touched_dates", "refresh"])
def test_erased_customers_leave_no_row(spark, monkeypatch, stop_at):
    lake = Lake.fresh(spark, "test-erase")
    row = lambda e, o, c, t: {"event_id": e, "order_id": o, "customer_id": c, "category": "a", "quantity": 1, "total_amount": 2.0, "event_timestamp": t, "ingestion_timestamp": t}
    bronze = bronze_rows(spark, [
        row("e1", "o1", "C1", T1), row("e2", "o1", " C-GONE\t", T2), row("e3", "o2", "C-GONE", T3), row("e4", "o3", None, T1), row("e5", "o4", "c-gone", T1),
    ]).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    append_bronze(bronze, lake.path("raw_orders"))
    replace_table(spark.createDataFrame([(1, "e2"), (2, "e3"), (3, "e4")], "audit_id long, event_id string"), lake, "review_audits")
    jobs.refresh_all(bronze.drop("ingestion_date"), lake)
    if stop_at:
        def stopped(*args, **kwargs):
            raise RuntimeError("cut short")

        with monkeypatch.context() as patch:
            patch.setattr(jobs, "refresh_all", stopped) if stop_at == "refresh" else patch.setattr(upkeep, stop_at, stopped)
            with pytest.raises(RuntimeError, match="cut short"):
                upkeep.erase_customers(spark, lake, ["C-GONE"])
    found = {r.table_name: (r.n_before, r.n_after) for r in upkeep.erase_customers(spark, lake, ["C-GONE", "nobody"]).collect()}
    assert {t: n for t, (_, n) in found.items()} == {
        "raw_orders": 3, "review_audits": 1, "orders_cleaned": 3, "dim_products": 1, "fact_orders": 3, "agg_daily_sales": 1, "ai_enriched_reviews": 3,
    }
    assert stop_at or found["raw_orders"][0] == 5 and found["orders_cleaned"][0] == 4
    assert spark.read.parquet(lake.path("orders_cleaned")).where("order_id = 'o1'").first().customer_id == "C1"
    for file in glob.glob(f"{lake.root}/**/*.parquet", recursive=True) + glob.glob(f"{lake.root}/**/*.json*", recursive=True):
        rows = spark.read.parquet(file) if file.endswith(".parquet") else spark.read.json(file)
        if "customer_id" in rows.columns:
            assert rows.where("customer_id like '%C-GONE%'").isEmpty(), file
