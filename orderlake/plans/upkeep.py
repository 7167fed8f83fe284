"""Jobs that mend or erase rows in a whole lake, and that a repeated run finishes if one is cut short."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import trim_ws
from orderlake.operators.incremental import in_partitions, write_touched_dates
from orderlake.plans import jobs
from orderlake.schemas import BRONZE_COLUMNS, EVENT_COLUMNS, STORED_BRONZE_SCHEMA
from orderlake.sources import events as ev
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import BRONZE_CLUSTERING, append_bronze, read_or_empty, replace_table

LINE_KEY = ["file_name", "line_no"]
REPAIRED = "repaired_event_lines"


def reload_quarantined_lines(spark: SparkSession, lake: Lake, load_time: dt.datetime) -> DataFrame:
    """Move quarantined lines whose only fault is quoted numbers to bronze; returns them with their place and event.

    Repaired lines are noted before they move. A run first finishes what an
    interrupted one has noted, under the load time noted then, so that each line
    ends up in bronze once and not in quarantine.
    """
    _finish_moves(spark, lake)
    parsed = ev.parse_event_lines(_quarantine(spark, lake), quoted_numbers=True)
    repaired = parsed.where(~F.col("_blank") & F.col("_reason").isNull()).withColumn("ingestion_timestamp", F.lit(load_time).cast("timestamp"))
    repaired = repaired.select(*LINE_KEY, *BRONZE_COLUMNS)
    repaired.write.mode("append").parquet(lake.path(REPAIRED))
    _finish_moves(spark, lake)
    noted = read_or_empty(spark, lake.path(REPAIRED), repaired).where(F.col("ingestion_timestamp") == F.lit(load_time).cast("timestamp"))
    return noted.select(*LINE_KEY, *EVENT_COLUMNS[:-1], "ingestion_timestamp", EVENT_COLUMNS[-1])


def _quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path("quarantine_event_lines")).select(*jobs.QUARANTINE_LINE_COLUMNS)


def _finish_moves(spark: SparkSession, lake: Lake) -> None:
    """Append noted lines that are still in quarantine to bronze, unless they are there, and take them out of quarantine.

    An append shows all its rows or none, so the events under the noted load time tell whether it took place.
    """
    quarantine = _quarantine(spark, lake)
    like = jobs.read_bronze_at(spark, lake).select(F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no"), *BRONZE_COLUMNS)
    noted = read_or_empty(spark, lake.path(REPAIRED), like)
    pending = noted.join(quarantine, LINE_KEY, "left_semi").withColumn("ingestion_date", F.to_date("ingestion_timestamp")).checkpoint()
    if pending.isEmpty():
        return
    loaded = jobs.read_bronze_at(spark, lake).where(in_partitions(pending, "ingestion_date")).select("event_id", "ingestion_timestamp")
    append_bronze(pending.join(loaded, ["event_id", "ingestion_timestamp"], "left_anti").select(*STORED_BRONZE_SCHEMA.names), lake.path("raw_orders"))
    replace_table(quarantine.join(pending, LINE_KEY, "left_anti"), lake, "quarantine_event_lines")


def erase_customers(spark: SparkSession, lake: Lake, customer_ids: Sequence[str]) -> DataFrame:
    """Erase the given customers' rows from bronze, audits and all derived tables; returns row counts before and after.

    White space around a stored ID is ignored. Only the load dates that hold an
    erased row are rewritten. Audits go first, as bronze tells which events are
    theirs, and the derived tables are always rebuilt: a repeated run finishes an
    interrupted one. The folders with the tables' earlier rows are emptied too.
    """
    bronze = jobs.read_bronze_at(spark, lake)
    audits = spark.read.parquet(lake.path("review_audits"))
    tables = ("raw_orders", "review_audits", *jobs.REFRESH_ORDER)
    before = _sizes(spark, lake, tables)
    hit = F.coalesce(trim_ws(F.col("customer_id")).isin(list(customer_ids)), F.lit(False))
    replace_table(audits.join(bronze.where(hit).select("event_id"), "event_id", "left_anti").select(*audits.columns), lake, "review_audits")
    touched = bronze.where(hit).select("ingestion_date").distinct().checkpoint()
    kept = bronze.where(in_partitions(touched, "ingestion_date")).where(~hit)
    write_touched_dates(spark, kept, touched, lake.path("raw_orders"), STORED_BRONZE_SCHEMA.names, "ingestion_date", BRONZE_CLUSTERING,
                        by_day=True)
    jobs.refresh_all(jobs.read_bronze_at(spark, lake).select(*BRONZE_COLUMNS), lake)
    for table in ("review_audits", *jobs.REFRESH_ORDER, "ai_enriched_reviews_export"):
        spark.range(0).write.mode("overwrite").parquet(lake.spare_path(table))
    after = _sizes(spark, lake, tables)
    return spark.createDataFrame([(t, before[t], after[t]) for t in tables], "table_name string, n_before long, n_after long")


def _sizes(spark: SparkSession, lake: Lake, tables: Sequence[str]) -> dict[str, int]:
    return {t: (jobs.read_bronze_at(spark, lake) if t == "raw_orders" else spark.read.parquet(lake.path(t))).count() for t in tables}
