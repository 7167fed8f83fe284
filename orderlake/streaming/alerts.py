"""Suspicious-review alerts kept current from the bronze stream, one per event.

Events can be loaded again with other values; the latest-loaded copy decides.
Each micro-batch merges its events' latest copies into a store by event ID, and
the alerts are those stored copies that the risk rule flags. So a reload never
repeats an alert, and a correction can raise or withdraw one, in whatever order
the copies arrive. Of a copy that isn't flagged, only its ID, load time and date
are stored: they tell older copies from newer ones, and no alert shows the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.scoring import default_rating, default_text, suspicious_condition
from orderlake.operators import cleaning, incremental
from orderlake.sources.lake import Lake
from orderlake.streaming.common import bronze_stream, with_trigger
from orderlake.streaming.upserts import NO_EVENT_DATE, merge_log, read_or_empty

ALERTS = "review_alerts"
ALERT_COLUMNS = ["event_id", "order_id", "customer_id", "rating", "review_text", "event_timestamp"]
STORED_COLUMNS = [*ALERT_COLUMNS, "ingestion_timestamp", "suspicious", "event_date"]


def judged_events(bronze: DataFrame) -> DataFrame:
    """The latest-loaded copy of each event, with the risk rule's verdict on its (defaulted) review."""
    hit = suspicious_condition(default_text(F.col("review_text")), default_rating(F.col("rating")))
    latest = cleaning.latest_per_key(bronze, keys=("event_id",), order_by=[F.col("ingestion_timestamp").desc()])
    day = F.coalesce(F.to_date("event_timestamp"), F.lit(NO_EVENT_DATE).cast("date"))
    shown = {c: F.when(F.col("suspicious"), F.col(c)) for c in ALERT_COLUMNS if c != "event_id"}
    return latest.withColumns({"suspicious": hit, "event_date": day}).withColumns(shown).select(*STORED_COLUMNS)


def start_alert_stream(
    spark: SparkSession,
    bronze_src: str,
    lake: Lake,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    path = lake.path(ALERTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        events = judged_events(batch)
        incremental.merge_into(
            s, path, read_or_empty(s, path, events), events, "event_id", ["ingestion_timestamp"], "event_date",
            merge_log(lake, ALERTS, checkpoint_dir, batch_id),
        )

    stream = bronze_stream(spark, bronze_src, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, available_now).start()


def read_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path(ALERTS)).where("suspicious").select(*ALERT_COLUMNS)
