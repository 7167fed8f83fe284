"""Streaming jobs on small made-up inputs: exactly-once files, order-independent upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlake.operators import cleaning, incremental
from orderlake.session import fresh_dir
from orderlake.sources.lake import Lake
from orderlake.streaming import upserts
from tests.compare import assert_rows_equal
from tests.helpers import bronze_rows, ts


def land(root: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def event(i: int) -> str:
    # a made-up event line
    return f'{{"event_id": "e{i}", "order_id": "O{i}", "event_timestamp": "2025-03-03T10:00:0{i % 10}Z"}}'


def test_silver_stream_is_order_independent(spark):
    work = fresh_dir(spark, "test-silver-stream")
    newer = [dict(event_id="e2", order_id="A", category="x", total_amount=2.0,
                  event_timestamp=ts("2024-01-03T10:00:00"), ingestion_timestamp=ts("2024-01-05T00:00:00"))]
    older = [
        dict(event_id="e1", order_id="A", category="x", total_amount=1.0,
             event_timestamp=ts("2024-01-01T10:00:00"), ingestion_timestamp=ts("2024-01-02T00:00:00")),
        dict(event_id="e3", order_id="B", category="y", total_amount=3.0,
             event_timestamp=ts("2024-01-01T11:00:00"), ingestion_timestamp=ts("2024-01-02T00:00:00")),
    ]
    src = f"{work}/bronze"
    lake = Lake(f"{work}/lake")
    for rows in (newer, older):  # the correction arrives first
        bronze_rows(spark, rows).coalesce(1).write.mode("append").parquet(src)
        upserts.start_silver_stream(spark, src, lake, f"{work}/checkpoint", (upserts.DAILY, upserts.SCORES),
                                    max_files_per_trigger=1).awaitTermination()
    expected = cleaning.clean_orders(bronze_rows(spark, newer + older))
    assert_rows_equal(upserts.read_silver(spark, lake).collect(), expected.collect())
    daily = upserts.read_daily(spark, lake)
    assert {r.order_date.isoformat() for r in daily.collect()} == {"2024-01-01", "2024-01-03"}
    assert daily.where(F.col("order_date") == "2024-01-01").first().total_orders == 1
    assert upserts.read_scores(spark, lake).count() == 2


def test_orders_are_rescored_without_a_shuffle(spark, monkeypatch):
    lake = Lake(fresh_dir(spark, "test-rescoring"))
    rows = [dict(event_id=f"e{i}", order_id=f"O{i}", review_text="Nice lamp", event_timestamp=ts(f"2024-01-0{i}T10:00:00"),
                 ingestion_timestamp=ts("2024-01-05T00:00:00")) for i in (1, 2, 3)]
    touched = upserts.merge_batch_into_silver(bronze_rows(spark, rows), lake, 0)
    shuffled = []
    clustered = incremental.clustered
    monkeypatch.setattr(incremental, "clustered", lambda *args: shuffled.append(1) or clustered(*args))
    upserts.refresh_scores_for(touched, lake)
    assert sorted(r.order_id for r in upserts.read_scores(spark, lake).collect()) == ["O1", "O2", "O3"]
    assert not shuffled
