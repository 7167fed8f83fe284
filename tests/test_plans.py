"""Physical plans keep the work in the JVM and push work to the scan."""

from __future__ import annotations

import pytest

from orderlake.plans import batch, loads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_uses_group_limit_on_both_sides_and_pushes_filters(spark, sf001):
    plan = plan_text(batch.clean_orders(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(event_timestamp)]" in plan


@pytest.mark.parametrize("name", [
    "executive_sales_kpis", "customer_sentiment_breakdown", "quality_report", "score_sentiment",
    "rules_vs_audit_agreement", "column_null_profile", "event_lateness_profile",
])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_text(getattr(batch, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_line_parsing_stays_in_the_jvm(spark, sf001):
    plan = plan_text(loads.landed_file_summary(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Generate" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = plan_text(batch.bronze_load_health(spark, sf001))
    assert "ReadSchema: struct<order_id:string,event_timestamp:timestamp,ingestion_timestamp:timestamp,event_id:string>" in plan \
        or "review_text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_capped_scores_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(batch.customer_sentiment_breakdown_capped(spark, sf001))


@pytest.mark.parametrize(("query", "scans"), [
    (batch.quality_report, 1), (loads.daily_sales_restatements, 1), (batch.orders_with_reviews, 2),
])
def test_orders_are_deduplicated_once(spark, sf0001, query, scans):
    """Further uses of the deduplicated orders reuse its shuffle; the first order IDs come from a scan of their own."""
    df = query(spark, sf0001)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == scans


def test_recent_loads_prune_old_partitions(spark, sf0001):
    import datetime as dt

    from orderlake.plans import jobs
    from orderlake.sources.lake import Lake
    from orderlake.sources.sinks import append_bronze
    from orderlake.sources.tables import read_bronze
    from pyspark.sql import functions as F

    lake = Lake.fresh(spark, "test-prune")
    bronze = read_bronze(spark, sf0001)
    append_bronze(bronze.withColumn("ingestion_date", F.to_date("ingestion_timestamp")), lake.path("raw_orders"))
    cutoff = jobs.latest_load_time(bronze) - dt.timedelta(days=7)
    recent = jobs.bronze_loaded_since(spark, lake, cutoff)
    plan = plan_text(recent)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert recent.count() == bronze.where(F.col("ingestion_timestamp") >= F.lit(cutoff)).count()


def test_touched_day_refresh_prunes_other_days(spark, sf0001):
    from orderlake.operators import incremental
    from orderlake.plans import jobs
    from orderlake.sources.lake import Lake
    from orderlake.sources.tables import read_bronze

    lake = Lake.fresh(spark, "test-touched-prune")
    silver = jobs.publish_silver(read_bronze(spark, sf0001), lake)
    touched = silver.select("order_date").distinct().limit(2).checkpoint()
    plan = plan_text(incremental.daily_sales_for_dates(silver, touched))
    assert "PartitionFilters: [order_date" in plan and " IN (" in plan
