"""Stored summaries against exact answers from all rows."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import summaries
from orderlake.plans import loads
from orderlake.sources.tables import read_bronze
from tests.helpers import bronze_rows, ts


def distance(a: list[float], b: list[float]) -> float:
    """The greatest difference between the shares of two sorted lists up to any of their values."""
    return max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in {*a, *b})


def test_turnover_of_many_customers_is_close(spark):
    """40,000 made-up customers on each of six dates, a quarter of them new every day."""
    day = F.col("id") % 6
    customer = (F.col("id") / 6).cast("long") + day * 10_000
    facts = spark.range(240_000).select(
        F.date_add(F.lit(dt.date(2025, 3, 3)), day.cast("int")).alias("order_date"), F.lit("A").alias("category"), customer.cast("string").alias("customer_id")
    )
    got = {r.period_end.day - 3: r for r in summaries.customer_turnover(summaries.daily_customers(facts), days=2).collect()}
    for d, row in got.items():
        now = {c for k in (d, d - 1) if k >= 0 for c in range(k * 10_000, k * 10_000 + 40_000)}
        before = {c for k in (d - 2, d - 3) if k >= 0 for c in range(k * 10_000, k * 10_000 + 40_000)}
        allowed = 0.05 * len(now | before)
        exact = (len(now), len(now - before), len(now & before), len(before - now))
        assert all(abs(a - b) <= allowed for a, b in zip(row[2:], exact)), (d, row, exact)


def test_drift_is_close_to_the_exact_distance(spark, sf001):
    rows = read_bronze(spark, sf001).select("ingestion_timestamp", "event_timestamp", "unit_price", "quantity").collect()
    values = defaultdict(list)
    for r in rows:
        delay = (r.ingestion_timestamp - r.event_timestamp).total_seconds() if r.event_timestamp else None
        for measure, v in (("unit_price", r.unit_price), ("quantity", r.quantity), ("delay_seconds", delay)):
            if v is not None and v == v:
                values[measure, r.ingestion_timestamp.date()].append(v)
    got = {(r.measure, r.load_date): r for r in loads.load_value_drift(spark, sf001).collect()}
    assert got.keys() == values.keys()
    last = {}
    for key in sorted(values):
        values[key].sort()
        before, last[key[0]] = last.get(key[0]), values[key]
        assert got[key].n_values == len(values[key])
        assert got[key].drift is None if before is None else abs(got[key].drift - distance(values[key], before)) <= 0.02, key


def test_faulty_prices_stand_out(spark):
    """Made-up loads: prices in cents on the third date, none on the second."""
    def load(day: int, factor: float | None) -> list[dict]:
        return [{"event_id": f"{day}-{i}", "unit_price": factor and (i + 1) * factor, "quantity": i % 3, "ingestion_timestamp": ts(f"2025-03-0{day}T08:00:00")}
                for i in range(300)]

    bronze = bronze_rows(spark, load(1, 1.0) + load(2, None) + load(3, 1000.0) + load(4, float("nan")))
    found = {(r.measure, r.load_date.day): (r.n_values, r.drift) for r in summaries.load_value_drift(summaries.load_profiles(bronze)).collect()}
    assert found == {("unit_price", 1): (300, None), ("unit_price", 3): (300, pytest.approx(1.0)),
                     **{("quantity", d): (300, None if d == 1 else 0.0) for d in (1, 2, 3, 4)}}


def test_no_rows_give_no_summaries(spark):
    empty = bronze_rows(spark, [])
    assert summaries.load_value_drift(summaries.load_profiles(empty)).isEmpty()
    facts = empty.select(F.to_date("event_timestamp").alias("order_date"), "category", "customer_id")
    assert summaries.customer_turnover(summaries.daily_customers(facts)).isEmpty()
