"""Queries that load, encode, export or rebuild tables.

Queries that write do so into a new lake folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, incremental, marts, outcomes, summaries
from orderlake.operators import audits as audit_ops
from orderlake.plans import jobs, upkeep, views
from orderlake.session import configure, fresh_dir
from orderlake.sources import events as ev
from orderlake.sources import messages as msg
from orderlake.sources.generate import generate_order_events as generate
from orderlake.sources.lake import Lake
from orderlake.sources.tables import read_bronze, read_catalog, read_event_lines, read_order_messages

LOAD_INTERVAL = dt.timedelta(minutes=15)
RESTATEMENT_WINDOW = dt.timedelta(days=7)


def next_load_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """One load interval after the newest bronze load."""
    return jobs.latest_load_time(read_bronze(spark, data_dir)) + LOAD_INTERVAL


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every buffered event file into a new bronze table in one load.

    Fails, appending nothing, when the buffer holds an invalid line.
    """
    configure(spark)
    return jobs.load_event_files(read_event_lines(spark, data_dir), Lake.fresh(spark), next_load_time(spark, data_dir))


def quarantine_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid buffered lines into bronze; return the quarantined invalid lines."""
    configure(spark)
    lake = Lake.fresh(spark)
    return jobs.quarantine_event_lines(read_event_lines(spark, data_dir), lake, next_load_time(spark, data_dir))


def reload_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the buffered lines, then repair the quarantined ones that only quote their numbers and load them too."""
    configure(spark)
    lake, load_time = Lake.fresh(spark), next_load_time(spark, data_dir)
    jobs.quarantine_event_lines(read_event_lines(spark, data_dir), lake, load_time)
    return upkeep.reload_quarantined_lines(spark, lake, load_time + LOAD_INTERVAL)


def read_reviews_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fields read from the raw buffer, as used when silver is missing."""
    return ev.review_fields_from_lines(read_event_lines(configure(spark), data_dir))


def landed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.landed_file_summary(read_event_lines(configure(spark), data_dir))


def encode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.encode_order_messages(read_bronze(configure(spark), data_dir))


def generate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic events as bronze has rows, from the catalogue, seed 42."""
    configure(spark)
    n = read_bronze(spark, data_dir).count()
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    return generate(spark, read_catalog(spark, data_dir), n=n, seed=42, start=start)


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned order; load the scored table and its JSONL export."""
    configure(spark)
    return jobs.score_bronze_reviews(read_bronze(spark, data_dir), Lake.fresh(spark))


def capped_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the 50 smallest order IDs and load them as the scored table."""
    configure(spark)
    return jobs.score_bronze_reviews(read_bronze(spark, data_dir), Lake.fresh(spark), limit=50)


def export_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, export as JSONL, and return each exported line with its order ID."""
    configure(spark)
    lake = Lake.fresh(spark)
    jobs.score_bronze_reviews(read_bronze(spark, data_dir), lake)
    lines = spark.read.text(lake.path("ai_enriched_reviews_export")).withColumnRenamed("value", "line")
    return lines.select(F.get_json_object("line", "$.order_id").alias("order_id"), "line")


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return jobs.refresh_all(read_bronze(spark, data_dir), Lake.fresh(spark))


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables and both reporting views under their lasting names in the database `orderlake`."""
    configure(spark)
    return views.publish_reporting_views(read_bronze(spark, data_dir), Lake(fresh_dir(spark, "lake"), database="orderlake"))


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return jobs.build_and_check(read_bronze(spark, data_dir), Lake.fresh(spark))


def restatement_cutoff(bronze: DataFrame) -> dt.datetime:
    """Loads in the last seven days count as new."""
    return jobs.latest_load_time(bronze) - RESTATEMENT_WINDOW


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales rows restated by the loads of the last seven days."""
    configure(spark)
    bronze = read_bronze(spark, data_dir)
    cutoff = restatement_cutoff(bronze)
    return incremental.daily_sales_restatements(*incremental.sales_before_and_after(bronze, cutoff))


def sample_orders_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 reviewed orders per order date, drawn with seed 7."""
    configure(spark)
    silver = cleaning.clean_orders(read_bronze(spark, data_dir))
    return audit_ops.sample_orders_for_audit(silver, k=20, seed=7)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned order table: by order date, sorted by category and customer."""
    configure(spark)
    return jobs.publish_silver(read_bronze(spark, data_dir), Lake.fresh(spark))


def build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table: by order date, sorted by product and customer."""
    configure(spark)
    silver = cleaning.clean_orders(read_bronze(spark, data_dir))
    return jobs.publish_facts(silver, Lake.fresh(spark))


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension table."""
    configure(spark)
    silver = cleaning.clean_orders(read_bronze(spark, data_dir))
    return jobs.publish_dimension(silver, Lake.fresh(spark))


def build_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily sales table."""
    configure(spark)
    facts = marts.build_order_facts(cleaning.clean_orders(read_bronze(spark, data_dir)))
    return jobs.publish_daily_sales(facts, Lake.fresh(spark))


def build_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the version history of every cleaned order."""
    configure(spark)
    return jobs.publish_history(read_bronze(spark, data_dir), Lake.fresh(spark))


def customer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new, kept and lost customers per category and week, from stored daily summaries."""
    configure(spark)
    facts = marts.build_order_facts(cleaning.clean_orders(read_bronze(spark, data_dir)))
    return summaries.customer_turnover(jobs.publish_daily_customers(facts, Lake.fresh(spark)), days=7)


def load_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts of prices, quantities and delays between load dates, from stored distributions."""
    configure(spark)
    return summaries.load_value_drift(jobs.publish_load_profiles(read_bronze(spark, data_dir), Lake.fresh(spark)))


def trace_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of every stored, buffered and delivered record once all are loaded."""
    configure(spark)
    waiting = read_event_lines(spark, data_dir), read_order_messages(spark, data_dir)
    return outcomes.trace_record_outcomes(read_bronze(spark, data_dir), *waiting, next_load_time(spark, data_dir))
