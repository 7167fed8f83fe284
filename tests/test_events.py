"""Event-line validation, the failing load, quarantine and the fallback read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from orderlake.plans import jobs
from orderlake.sources.lake import Lake

# Lines are made up for the test.
LINES = [
    ('{"event_id": "a", "quantity": 2, "unit_price": 1.5, "event_timestamp": "2025-03-03T10:27:41.041054-05:00"}', None),
    ('{"event_id": "b", "quantity": "2"}', "bad_type"),
    ('{"order_id": "x"}', "missing_event_id"),
    ('{"event_id": null}', "missing_event_id"),
    ('{"event_id": 5}', "bad_type"),
    ('{"event_id": "c"} trailing', "malformed_json"),
    ('{"event_id": "d"}{"e": 1}', "malformed_json"),
    ('{"event_id": "e", "event_timestamp": "2025-03-03 10:00:00"}', "bad_type"),
    ('{"event_id": "f", "rating": 2.0, "coupon_code": "X"}', "bad_type"),
    ('[1, 2]', "malformed_json"),
    ('{"event_id": "g", "unit_price": 3, "total_amount": 1e2, "coupon_code": "Y", "event_timestamp": "2025-03-03T10:00:00Z"}', None),
    ('{"event_id": "h", "review_text": "caf\\u00e9 \\ud83d\\udc4d 日本"', "malformed_json"),
    ('{"event_id": "i", "review_text": "caf\\u00e9 \\ud83d\\udc4d 日本", "rating": null}', None),
    ("   \t", "blank"),
    ("", "blank"),
]


def lines_df(spark, items):
    return spark.createDataFrame(
        [("f.jsonl", i + 1, line, dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)) for i, (line, _) in enumerate(items)],
        "file_name string, line_no bigint, line string, file_time timestamp",
    )


def test_load_fails_on_invalid_line_and_appends_nothing(spark):
    lake = Lake.fresh(spark, "test-load")
    with pytest.raises(SparkRuntimeException):
        jobs.load_event_files(lines_df(spark, LINES), lake, dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(Exception):
        spark.read.parquet(lake.path("raw_orders")).count()


def test_load_appends_valid_lines_with_one_stamp(spark):
    valid = [item for item in LINES if item[1] in (None, "blank")]
    lake = Lake.fresh(spark, "test-load")
    at = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    out = jobs.load_event_files(lines_df(spark, valid + valid[:1]), lake, at)
    assert out.count() == 4
    assert {r.ingestion_timestamp for r in out.collect()} == {dt.datetime(2025, 5, 1, 12)}
    assert {r.ingestion_date for r in out.collect()} == {dt.date(2025, 5, 1)}


def test_quarantine_splits_every_non_blank_line(spark):
    lake = Lake.fresh(spark, "test-quarantine")
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    bad = jobs.quarantine_event_lines(lines_df(spark, LINES), lake, at)
    loaded = spark.read.parquet(lake.path("raw_orders"))
    non_blank = sum(1 for _, r in LINES if r != "blank")
    assert bad.count() + loaded.count() == non_blank
    assert {r.line_no for r in bad.collect()}.isdisjoint({1, 11, 13})
