"""What became of every received record on its way to the cleaned orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import VERSION_ORDER
from orderlake.sources import events as ev
from orderlake.sources import messages as msg

EVENT_KEY = ("order_id", "event_id", "event_timestamp")


def _records(source: str, rows: DataFrame, received: str, load_time: Column, outcome: Column) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"), F.to_date(received).alias("received_on"), outcome.alias("outcome"), *EVENT_KEY,
        load_time.alias("ingestion_timestamp"),
    )


def trace_record_outcomes(bronze: DataFrame, lines: DataFrame, messages: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Records per source, day of receipt and outcome, when lines and messages are loaded into bronze at ``load_time``.

    Each record has the first outcome that applies: ``blank``, ``invalid``,
    ``redelivered``, ``incomplete`` (no order ID or event time), ``current`` (the
    cleaned order's version, copies included) or ``superseded``.
    """
    loaded = F.lit(load_time).cast("timestamp")
    first = messages.groupBy("message_id").agg(F.min("delivery_attempt").alias("first_attempt"))
    deliveries = msg.parse_messages(messages.join(first, "message_id"))
    records = _records("raw_orders", bronze, "ingestion_timestamp", F.col("ingestion_timestamp"), F.lit(None).cast("string")).unionByName(
        _records("event_lines", ev.parse_event_lines(lines), "file_time", loaded,
                 F.when(F.col("_blank"), "blank").when(F.col("_reason").isNotNull(), "invalid"))
    ).unionByName(
        _records("order_messages", deliveries, "received_at", loaded,
                 F.when(~F.col("_valid"), "invalid").when(F.col("delivery_attempt") > F.col("first_attempt"), "redelivered"))
    )
    incomplete = F.col("order_id").isNull() | F.col("event_timestamp").isNull()
    settled = F.coalesce("outcome", F.when(incomplete, "incomplete"))
    version = F.when(settled.isNull(), F.struct(*VERSION_ORDER))
    # Settled records need no order: counted first, they leave a few rows instead of one huge group without an order ID.
    counted = records.select(
        "source", "received_on", settled.alias("settled"), F.when(settled.isNull(), F.col("order_id")).alias("order_id"), version.alias("version")
    ).groupBy("source", "received_on", "settled", "order_id", "version").agg(F.count(F.lit(1)).alias("n"))
    newest = counted.where("order_id is not null").groupBy("order_id").agg(F.max("version").alias("newest"))
    place = F.when(F.col("version") == F.col("newest"), "current").otherwise("superseded")
    return counted.join(newest, "order_id", "left").groupBy(
        "source", "received_on", F.coalesce("settled", place).alias("outcome")
    ).agg(F.sum("n").alias("n_records"))
