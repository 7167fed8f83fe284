"""Tables kept current from the bronze stream by idempotent merges.

Each micro-batch is merged into the stored cleaned orders by version rank
(load time, event time, event ID), so arrival order and batch boundaries
do not matter. Downstream tables are then recomputed for the touched order
dates only: daily sales (an order that changed or moved leaves its old
row), and review scores. Because the merge ignores versions that do not
outrank the stored row, re-running a batch after a failure (foreachBatch is
at-least-once) leaves the same tables: the outcome is exactly-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderlake.operators import incremental, reviews
from orderlake.schemas import DAILY_SALES_COLUMNS, SCORED_REVIEW_COLUMNS, SILVER_COLUMNS
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import read_or_empty
from orderlake.streaming.common import bronze_stream, with_trigger

SILVER, DAILY, SCORES, WINDOWS = "orders_cleaned", "agg_daily_sales", "ai_enriched_reviews", "event_windows"
WINDOW_COLUMNS = ["window_start", "window_end", "n_events", "n_orders", "gross_amount"]
NO_EVENT_DATE = "1900-01-01"
EVENT_STORE_COLUMNS = ["event_id", "order_id", "total_amount", "event_timestamp", "ingestion_timestamp", "event_date"]


def merge_log(lake: Lake, table: str, checkpoint_dir: str, batch_id: int) -> str:
    """The log of one batch, apart for each table and each stream (told by its checkpoint)."""
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]
    return f"{lake.path('merge_log')}/{table}-{stream}/batch_id={batch_id}"


def merge_batch_into_silver(batch: DataFrame, lake: Lake, batch_id: int, checkpoint_dir: str = "") -> DataFrame | None:
    """Merge one bronze batch into silver; returns the touched dates (materialised)."""
    spark = batch.sparkSession
    path = lake.path(SILVER)
    candidates = incremental.silver_candidates(batch)
    stored = read_or_empty(spark, path, candidates)
    log = merge_log(lake, SILVER, checkpoint_dir, batch_id)
    touched = incremental.merge_into(
        spark, path, stored, candidates, "order_id", incremental.cleaning.VERSION_ORDER, "order_date", log, ("category", "customer_id")
    )
    return None if touched.isEmpty() else touched


def refresh_daily_for(touched: DataFrame, lake: Lake) -> None:
    spark = touched.sparkSession
    silver = spark.read.parquet(lake.path(SILVER)).select(*SILVER_COLUMNS)
    daily = incremental.daily_sales_for_dates(silver, touched)
    incremental.write_touched_dates(spark, daily, touched, lake.path(DAILY), DAILY_SALES_COLUMNS, "order_date",
                                    ("category",))


def refresh_scores_for(touched: DataFrame, lake: Lake) -> None:
    """Rescore every order of the touched dates (scores are stored by order date, as the orders are)."""
    spark = touched.sparkSession
    silver = spark.read.parquet(lake.path(SILVER)).where(incremental.in_partitions(touched, "order_date"))
    scored = reviews.score_in_place(reviews.default_review_fields(silver))
    incremental.write_touched_dates(spark, scored, touched, lake.path(SCORES),
                                    [*SCORED_REVIEW_COLUMNS, "order_date"], "order_date", by_day=True)


def start_silver_stream(
    spark: SparkSession,
    bronze_src: str,
    lake: Lake,
    checkpoint_dir: str,
    maintain: tuple[str, ...] = (),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep silver current from the bronze stream, plus daily sales and/or scores."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_batch_into_silver(batch, lake, batch_id, checkpoint_dir)
        if touched is None:
            return
        if DAILY in maintain:
            refresh_daily_for(touched, lake)
        if SCORES in maintain:
            refresh_scores_for(touched, lake)

    stream = bronze_stream(spark, bronze_src, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, available_now).start()


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path(SILVER)).select(*SILVER_COLUMNS)


def read_daily(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path(DAILY)).select(*DAILY_SALES_COLUMNS)


def read_scores(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path(SCORES)).select(*SCORED_REVIEW_COLUMNS)


# -- event-time windows ---------------------------------------------------------

def window_counts(events: DataFrame) -> DataFrame:
    """15-minute event-time windows aligned to UTC midnight, from distinct events."""
    w = F.window("event_timestamp", "15 minutes")
    return events.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("total_amount").alias("gross_amount"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_events", "n_orders",
        "gross_amount",
    )


def start_window_stream(
    spark: SparkSession,
    bronze_src: str,
    lake: Lake,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep 15-minute window counts current, with no lateness limit.

    Distinct events (latest-loaded copy per event ID) are merged into an
    event store partitioned by event date; the windows of the touched dates
    are then recounted from the store, so a late event updates its window.
    """
    events_path, windows_path = lake.path("event_store"), lake.path(WINDOWS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        latest = Window.partitionBy("event_id").orderBy(F.col("ingestion_timestamp").desc())
        # Events whose latest copy has no event time are stored too, under a
        # placeholder date, so they still displace an older timed copy.
        candidates = (
            batch.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .withColumn("event_date", F.coalesce(F.to_date("event_timestamp"), F.lit(NO_EVENT_DATE).cast("date")))
            .select(*EVENT_STORE_COLUMNS)
        )
        stored = read_or_empty(s, events_path, candidates)
        log = merge_log(lake, WINDOWS, checkpoint_dir, batch_id)
        touched = incremental.merge_into(s, events_path, stored, candidates, "event_id", ["ingestion_timestamp"], "event_date", log)
        if touched.isEmpty():
            return
        store = (
            s.read.parquet(events_path).where(incremental.in_partitions(touched, "event_date"))
            .where(F.col("event_timestamp").isNotNull())
        )
        counts = window_counts(store).withColumn("event_date", F.to_date("window_start"))
        incremental.write_touched_dates(s, counts, touched, windows_path, [*WINDOW_COLUMNS, "event_date"],
                                        "event_date")

    stream = bronze_stream(spark, bronze_src, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, available_now).start()


def read_windows(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path(WINDOWS)).select(*WINDOW_COLUMNS)
