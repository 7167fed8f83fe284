"""Properties: order and partitioning do not matter, revenue agrees across
tables, and replaying the buffer only changes load times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators import cleaning, marts, reviews
from orderlake.plans import jobs
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import append_bronze
from orderlake.sources.tables import read_bronze, read_event_lines
from tests.compare import assert_rows_equal


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    bronze = read_bronze(spark, sf001)
    shuffled = bronze.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    assert_rows_equal(cleaning.clean_orders(shuffled).collect(), cleaning.clean_orders(bronze).collect())


def test_revenue_agrees_across_tables(spark, sf001):
    facts = marts.build_order_facts(cleaning.clean_orders(read_bronze(spark, sf001)))
    fact_total = facts.agg(F.sum("total_amount")).first()[0]
    daily_total = marts.build_daily_sales(facts).agg(F.sum("total_revenue")).first()[0]
    breakdown_total = reviews.breakdown_of_scored(reviews.score_in_place(facts)).agg(F.sum("total_revenue")).first()[0]
    assert fact_total == daily_total == breakdown_total


def _replayed(spark, sf0001, t1):
    lake = Lake.fresh(spark, "test-replay")
    bronze = read_bronze(spark, sf0001)
    append_bronze(bronze.withColumn("ingestion_date", F.to_date("ingestion_timestamp")), lake.path("raw_orders"))
    return jobs.replay_event_buffer(read_event_lines(spark, sf0001), lake, t1, t1 + dt.timedelta(minutes=15))


def test_replay_changes_only_load_times(spark, sf0001):
    t = jobs.latest_load_time(read_bronze(spark, sf0001)) + dt.timedelta(hours=1)
    first = _replayed(spark, sf0001, t).drop("ingestion_timestamp")
    later = _replayed(spark, sf0001, t + dt.timedelta(days=3)).drop("ingestion_timestamp")
    assert_rows_equal(first.collect(), later.collect())
