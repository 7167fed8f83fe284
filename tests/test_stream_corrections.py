"""Streams over rows that arrive late, twice or with other values; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.session import fresh_dir
from orderlake.sources.lake import Lake
from orderlake.sources.tables import read_bronze
from orderlake.streaming import alerts, upserts


@pytest.mark.parametrize("latest_first", [False, True])
def test_alerts_follow_the_latest_copy(spark, sf0001, tmp_path, latest_first):
    row = read_bronze(spark, sf0001).where("order_id is not null and event_timestamp is not null").limit(1)
    at = lambda day: F.lit(f"2025-05-{day} 00:00:00").cast("timestamp")
    copy = lambda name, day, text, rating: row.withColumns({
        "event_id": F.lit(name), "ingestion_timestamp": at(day), "review_text": F.lit(text), "rating": F.lit(rating).cast("bigint"),
    })
    risky, calm = "I want a refund, suspicious seller", "Nice lamp"
    older = copy("cleared", "01", risky, 1).union(copy("raised", "01", calm, 5))
    newer = copy("cleared", "02", calm, 5).union(copy("raised", "02", risky, 1))
    src, lake = str(tmp_path / "bronze"), Lake(str(tmp_path / "lake"))
    for part in (newer, older) if latest_first else (older, newer):
        part.write.mode("append").parquet(src)
        alerts.start_alert_stream(spark, src, lake, str(tmp_path / "log")).awaitTermination()
    assert [r.event_id for r in alerts.read_alerts(spark, lake).collect()] == ["raised"]


def test_only_flagged_events_are_stored_in_full(spark, sf0001):
    rows = read_bronze(spark, sf0001).where("order_id is not null and event_timestamp is not null").limit(1)
    calm = rows.withColumns({"event_id": F.lit("calm"), "review_text": F.lit("Nice lamp"), "rating": F.lit(5).cast("bigint")})
    risky = rows.withColumns({"event_id": F.lit("risky"), "review_text": F.lit("I want a refund, suspicious seller"), "rating": F.lit(1).cast("bigint")})
    stored = {r.event_id: r.asDict() for r in alerts.judged_events(calm.union(risky)).collect()}
    assert [c for c, v in stored["calm"].items() if v is not None] == ["event_id", "ingestion_timestamp", "suspicious", "event_date"]
    assert None not in stored["risky"].values()


def test_two_streams_share_a_lake(spark, sf0001, tmp_path):
    src, lake = str(tmp_path / "bronze"), Lake(str(tmp_path / "lake"))
    rows = read_bronze(spark, sf0001).where("order_id is not null").orderBy("event_id").limit(20)
    for part in (rows.where("event_timestamp is null"), rows):
        part.coalesce(1).write.mode("append").parquet(src)
        upserts.start_silver_stream(spark, src, lake, str(tmp_path / "silver-log")).awaitTermination()
        upserts.start_window_stream(spark, src, lake, str(tmp_path / "window-log")).awaitTermination()
    assert upserts.read_silver(spark, lake).count() > 0
    assert upserts.read_windows(spark, lake).count() > 0


def test_a_table_that_cannot_be_read_is_not_taken_for_a_missing_one(spark):
    path = fresh_dir(spark, "unreadable")
    spark.range(3).selectExpr("cast(id as string) as value").write.text(path)
    with pytest.raises(Exception, match="not a Parquet file"):
        upserts.read_or_empty(spark, path, spark.range(1)).collect()
    assert upserts.read_or_empty(spark, path + "-none", spark.range(1)).count() == 0
