"""Merging bronze batches into stored silver and daily sales (made-up orders)."""

from __future__ import annotations

import os

from orderlake.operators import cleaning, marts
from orderlake.plans import jobs
from orderlake.sources.lake import Lake
from tests.compare import assert_rows_equal
from tests.helpers import bronze_rows, ts

T1, T2 = ts("2024-01-10T00:00:00"), ts("2024-01-11T00:00:00")
BASE = [
    dict(event_id="e1", order_id="A", category="x", total_amount=1.0, event_timestamp=ts("2024-01-01T10:00:00"), ingestion_timestamp=T1),
    dict(event_id="e2", order_id="B", category="x", total_amount=2.0, event_timestamp=ts("2024-01-02T10:00:00"), ingestion_timestamp=T1),
    dict(event_id="e3", order_id="C", category="y", total_amount=3.0, event_timestamp=ts("2024-01-02T11:00:00"), ingestion_timestamp=T1),
]
BATCH = [
    # A moves from 2024-01-01 (its only order) to 2024-01-03
    dict(event_id="e4", order_id="A", category="x", total_amount=4.0, event_timestamp=ts("2024-01-03T10:00:00"), ingestion_timestamp=T2),
    # an older version of B arriving late loses
    dict(event_id="e0", order_id="B", category="x", total_amount=9.0, event_timestamp=ts("2024-01-02T09:00:00"), ingestion_timestamp=ts("2024-01-09T00:00:00")),
    # a new order
    dict(event_id="e5", order_id="D", category="y", total_amount=5.0, event_timestamp=ts("2024-01-02T12:00:00"), ingestion_timestamp=T2),
]


def _dates(path):
    """Order dates that still hold data files."""
    root = path.replace("file:", "")
    return sorted(
        d for d in os.listdir(root)
        if d.startswith("order_date=") and any(f.endswith(".parquet") for f in os.listdir(os.path.join(root, d)))
    )


def test_merge_equals_rebuild_and_is_idempotent(spark):
    lake = Lake.fresh(spark, "test-merge")
    jobs.publish_silver(bronze_rows(spark, BASE), lake)
    merged = jobs.merge_orders_incremental(bronze_rows(spark, BATCH), lake)
    rebuilt = cleaning.clean_orders(bronze_rows(spark, BASE + BATCH))
    assert_rows_equal(merged.collect(), rebuilt.collect())
    assert "order_date=2024-01-01" not in _dates(lake.path("orders_cleaned"))
    again = jobs.merge_orders_incremental(bronze_rows(spark, BATCH), lake)
    assert_rows_equal(again.collect(), rebuilt.collect())


def test_daily_refresh_equals_rebuild(spark):
    lake = Lake.fresh(spark, "test-daily")
    silver = jobs.publish_silver(bronze_rows(spark, BASE), lake)
    jobs.publish_daily_sales(marts.build_order_facts(silver), lake)
    daily = jobs.refresh_daily_sales_incremental(bronze_rows(spark, BATCH), lake)
    expected = marts.build_daily_sales(marts.build_order_facts(cleaning.clean_orders(bronze_rows(spark, BASE + BATCH))))
    assert_rows_equal(daily.collect(), expected.collect())
    assert "order_date=2024-01-01" not in _dates(lake.path("agg_daily_sales"))
    # Running the same batch again (its touched dates are logged) keeps every row.
    again = jobs.refresh_daily_sales_incremental(bronze_rows(spark, BATCH), lake)
    assert_rows_equal(again.collect(), expected.collect())
    silver = cleaning.clean_orders(bronze_rows(spark, BASE + BATCH))
    assert_rows_equal(spark.read.parquet(lake.path("orders_cleaned")).select(*silver.columns).collect(), silver.collect())


def test_retry_heals_an_interrupted_merge(spark):
    """A moved order whose old date was not cleared is fixed by re-running the batch."""
    from orderlake.operators import incremental
    from orderlake.schemas import SILVER_COLUMNS
    from orderlake.sources.sinks import read_table_at

    lake = Lake.fresh(spark, "test-retry")
    jobs.publish_silver(bronze_rows(spark, BASE), lake)
    path = lake.path("orders_cleaned")
    stored = read_table_at(spark, path, SILVER_COLUMNS)
    content, touched = incremental.merge_orders(stored, bronze_rows(spark, BATCH))
    # Interrupted attempt: the winners' dates are written, the emptied date is not cleared.
    content.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("order_date").parquet(path)
    assert read_table_at(spark, path, SILVER_COLUMNS).where("order_id = 'A'").count() == 2
    healed = jobs.merge_orders_incremental(bronze_rows(spark, BATCH), lake)
    rebuilt = cleaning.clean_orders(bronze_rows(spark, BASE + BATCH))
    assert_rows_equal(healed.collect(), rebuilt.collect())


def test_a_merge_keeps_no_copy_of_the_table(spark, monkeypatch):
    """Only the touched dates go to the checkpoint folder, whose files stay until the session's owner removes them."""
    lake = Lake.fresh(spark, "test-copies")
    jobs.publish_silver(bronze_rows(spark, BASE), lake)
    kind, kept = type(spark.range(1)), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *args: kept.append(self.columns) or checkpoint(self, *args))
    jobs.merge_orders_incremental(bronze_rows(spark, BATCH), lake)
    assert kept and all(columns == ["order_date"] for columns in kept)


def test_history_shuffles_orders_once(spark, capsys):
    from orderlake.operators.history import order_history

    order_history(bronze_rows(spark, BASE)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
