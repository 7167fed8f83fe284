"""Written tables: one folder per day, rows sorted by the clustering columns."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlake.plans import jobs
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import append_bronze
from orderlake.sources.tables import read_bronze


def _sorted(values) -> bool:
    keyed = [(v[0] is not None, v[0] or "", v[1] is not None, v[1] or "") for v in values]
    return keyed == sorted(keyed)


def test_silver_files_are_day_partitioned_and_clustered(spark, sf001):
    lake = Lake.fresh(spark, "test-layout")
    silver = jobs.publish_silver(read_bronze(spark, sf001), lake)
    root = lake.path("orders_cleaned").replace("file:", "")
    files = glob.glob(os.path.join(root, "order_date=*", "*.parquet"))
    days = {os.path.basename(os.path.dirname(f)) for f in files}
    assert len(days) == silver.select("order_date").distinct().count()
    for f in files:
        table = pq.read_table(f, columns=["category", "customer_id"])
        assert _sorted(list(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))), f


def test_bronze_is_clustered_and_readable_without_rows(spark, sf0001):
    lake, compacted = Lake.fresh(spark, "test-bronze"), Lake.fresh(spark, "test-compacted")
    bronze = read_bronze(spark, sf0001).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    append_bronze(bronze.limit(0), lake.path("raw_orders"))
    assert jobs.read_bronze_at(spark, lake).count() == 0 and jobs.compact_bronze(spark, lake, Lake.fresh(spark)).count() == 0
    append_bronze(bronze, lake.path("raw_orders"))
    assert jobs.compact_bronze(spark, lake, compacted).exceptAll(bronze).isEmpty()
    assert jobs.read_bronze_at(spark, compacted).count() == bronze.count()
    for f in glob.glob(os.path.join(compacted.path("raw_orders").replace("file:", ""), "ingestion_date=*", "*.parquet")):
        table = pq.read_table(f, columns=["category", "customer_id"])
        assert _sorted(list(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))), f


def test_scoring_no_orders_keeps_the_stored_reviews(spark, sf0001):
    lake, bronze = Lake.fresh(spark, "test-reviews"), read_bronze(spark, sf0001)
    assert jobs.score_bronze_reviews(bronze.limit(0), lake).count() == 0
    n = jobs.score_bronze_reviews(bronze, lake).count()
    assert n > 0 and jobs.score_bronze_reviews(bronze.limit(0), lake).count() == n
