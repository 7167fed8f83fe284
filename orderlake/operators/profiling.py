"""Profiles of the bronze loads, order versions and broker deliveries.

These expose reloads, corrections, late events and redeliveries so that
cleaning rules and streaming lateness allowances can be sized from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import trim_upper
from orderlake.operators.cleaning import VERSION_ORDER, drop_incomplete


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def bronze_load_health(bronze: DataFrame) -> DataFrame:
    """Per load: rows, distinct events and orders, missing keys, event-time range."""
    return bronze.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.when(F.col("order_id").isNull(), True)).alias("n_null_order_id"),
        F.count(F.when(F.col("event_timestamp").isNull(), True)).alias("n_null_event_time"),
        F.min("event_timestamp").alias("min_event_timestamp"),
        F.max("event_timestamp").alias("max_event_timestamp"),
    )


def duplicate_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Sets of identical rows within one load, with their number of copies.

    Rows equal in event ID and load time are exact copies of each other
    (a property of the bronze table), so grouping on those two columns finds
    the copy sets while shuffling two columns instead of sixteen. Reloads
    differ in load time and are therefore not copies.
    """
    return (
        bronze.groupBy("event_id", "ingestion_timestamp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def order_versions(bronze: DataFrame) -> DataFrame:
    """Per order ID: rows, events, loads, customers and the load-time range."""
    return (
        bronze.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("event_id").alias("n_events"),
            F.count_distinct("ingestion_timestamp").alias("n_loads"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )


def moved_orders(bronze: DataFrame) -> DataFrame:
    """Orders whose complete versions span several event dates, with the date of the newest version."""
    return (
        drop_incomplete(bronze)
        .select("order_id", F.to_date("event_timestamp").alias("d"), F.struct(*VERSION_ORDER).alias("version"))
        .groupBy("order_id", "d").agg(F.max("version").alias("version"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            F.max_by("d", "version").alias("current_date_kept"),
        )
        .where(F.col("n_dates") >= 2)
    )


def event_lateness_profile(bronze: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per event date: events, late events, events ahead of their load, max delay.

    An event's time is that of its latest-loaded copy; its delay runs from
    that time to its first load.
    """
    events = bronze.groupBy("event_id").agg(
        F.max_by("event_timestamp", "ingestion_timestamp").alias("event_timestamp"),
        F.min("ingestion_timestamp").alias("first_ingested"),
    ).where(F.col("event_timestamp").isNotNull())
    delay = _seconds_between("first_ingested", "event_timestamp")
    return (
        events.select(F.to_date("event_timestamp").alias("event_date"), delay.alias("delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("delay") > threshold_seconds, True)).alias("n_late"),
            F.count(F.when(F.col("delay") < 0, True)).alias("n_ahead"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def category_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Every raw category spelling, its normalised form and its row count."""
    return (
        bronze.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("category_raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("category_raw", trim_upper(F.col("category_raw")).alias("category"), "n_rows")
    )


def replayed_loads(bronze: DataFrame) -> DataFrame:
    """Per load: distinct events, and how many of them an earlier load already held."""
    pairs = bronze.select("event_id", "ingestion_timestamp").distinct()
    first_load = F.min("ingestion_timestamp").over(Window.partitionBy("event_id"))
    flagged = pairs.withColumn("seen_before", F.col("ingestion_timestamp") > first_load)
    return (
        flagged.groupBy("ingestion_timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("seen_before"), True)).alias("n_seen_before"),
        )
        .withColumn("replay_share", F.col("n_seen_before") / F.col("n_events"))
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Per broker message: deliveries and the lag from publish to first receipt."""
    per_message = messages.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_message.withColumn("first_lag_seconds", _seconds_between("first_received", "publish_time"))
