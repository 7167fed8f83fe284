"""Rebuilt tables are replaced at once: readers find whole versions, also after a failed rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import batch, jobs, views
from orderlake.session import fresh_dir
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import replace_table
from orderlake.sources.tables import read_bronze


@pytest.fixture(scope="module")
def few_days(spark, sf0001, tmp_path_factory):
    """Bronze rows of three days, as a table folder."""
    folder = str(tmp_path_factory.mktemp("days"))
    read_bronze(spark, sf0001).where("event_timestamp between '2025-03-10' and '2025-03-13'").write.parquet(f"{folder}/raw_orders.parquet")
    return folder


def rows(df):
    return sorted(map(repr, df.collect()))


def test_failed_rebuild_keeps_the_old_rows(spark, few_days):
    lake, bronze = Lake.fresh(spark, "test-replace"), read_bronze(spark, few_days)
    old = rows(jobs.publish_silver(bronze, lake))
    broken = bronze.withColumn("quantity", F.when(F.col("quantity") == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("quantity")))
    for _ in range(2):
        with pytest.raises(Exception, match="lost"):
            jobs.publish_silver(broken, lake)
        assert rows(views.silver(spark, lake)) == old
    fewer = jobs.publish_silver(bronze.where("quantity = 1"), lake)
    assert 0 < fewer.count() < len(old) and fewer.where("quantity <> 1").isEmpty()
    assert rows(jobs.publish_silver(bronze, lake)) == old


def test_names_follow_rebuilds_and_outlast_sessions(spark, few_days):
    bronze = read_bronze(spark, few_days)
    lake = Lake(fresh_dir(spark, "test-names"), database="reports_test")
    first = rows(views.publish_reporting_views(bronze, lake))
    assert rows(views.publish_reporting_views(bronze, lake)) == first
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    for name, query in (("vw_executive_sales_kpis", batch.executive_sales_kpis), ("vw_customer_sentiment_breakdown", batch.customer_sentiment_breakdown)):
        wanted = query(spark, few_days)
        assert rows(other.table(f"reports_test.{name}").select(*wanted.columns)) == rows(wanted)
    replace_table(spark.table("reports_test.agg_daily_sales").where("category = 'BEAUTY'"), lake, "agg_daily_sales", "order_date")
    kpis = other.table("reports_test.vw_executive_sales_kpis")
    assert [r.category for r in kpis.select("category").distinct().collect()] == ["BEAUTY"]
    assert "PartitionFilters: [isnotnull(order_date" in kpis.where("order_date = '2025-03-10'")._jdf.queryExecution().executedPlan().toString()
