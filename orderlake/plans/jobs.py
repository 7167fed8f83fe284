"""Jobs that write tables: loads into bronze and the daily rebuilds.

Silver is written once and read back for its consumers (dimension, facts,
scores), so the deduplicating shuffle of bronze runs once per refresh and
each gold table starts from a plain Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, history, incremental, marts, quality, reviews, summaries
from orderlake.schemas import (
    BRONZE_COLUMNS,
    DAILY_SALES_COLUMNS,
    FACT_COLUMNS,
    HISTORY_COLUMNS,
    SCORED_REVIEW_COLUMNS,
    SILVER_COLUMNS,
    STORED_BRONZE_SCHEMA,
)
from orderlake.sources import events as ev
from orderlake.sources import messages as msg
from orderlake.sources.lake import Lake
from orderlake.sources.sinks import BRONZE_CLUSTERING, append_bronze, read_or_empty, read_table_at, replace_table, write_jsonl, write_table

DIM_COLUMNS = [
    "product_id", "product_name", "category", "avg_unit_price", "first_seen_timestamp", "last_updated_timestamp",
]
QUARANTINE_LINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

# Refresh order of the derived tables.
REFRESH_ORDER = ("orders_cleaned", "dim_products", "fact_orders", "agg_daily_sales", "ai_enriched_reviews")


def publish_silver(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the cleaned orders: by order date, clustered on category and customer."""
    silver = cleaning.clean_orders(bronze)
    replace_table(silver, lake, "orders_cleaned", partition_by="order_date", cluster_by=("category", "customer_id"))
    return read_table_at(bronze.sparkSession, lake.path("orders_cleaned"), SILVER_COLUMNS)


def publish_dimension(silver: DataFrame, lake: Lake) -> DataFrame:
    replace_table(marts.build_product_dimension(silver), lake, "dim_products")
    return read_table_at(silver.sparkSession, lake.path("dim_products"), DIM_COLUMNS)


def publish_facts(silver: DataFrame, lake: Lake, stored: bool = False) -> DataFrame:
    """Rebuild the fact table: by order date, clustered on product and customer.

    `stored` tells that the cleaned orders are read from their table, which has the same day folders.
    """
    facts = marts.build_order_facts(silver)
    replace_table(facts, lake, "fact_orders", partition_by="order_date", cluster_by=("product_id", "customer_id"), by_day=stored)
    return read_table_at(silver.sparkSession, lake.path("fact_orders"), FACT_COLUMNS)


def publish_daily_sales(facts: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild daily sales, one folder per order date so dates can be refreshed alone."""
    replace_table(marts.build_daily_sales(facts), lake, "agg_daily_sales", partition_by="order_date", cluster_by=("category",))
    return read_table_at(facts.sparkSession, lake.path("agg_daily_sales"), DAILY_SALES_COLUMNS)


def publish_history(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the version history of all cleaned orders, by order date."""
    replace_table(history.order_history(bronze), lake, "order_history", partition_by="order_date", cluster_by=("order_id", "valid_from"))
    return read_table_at(bronze.sparkSession, lake.path("order_history"), HISTORY_COLUMNS)


def publish_daily_customers(facts: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the stored customer summaries of each order date and category."""
    replace_table(summaries.daily_customers(facts), lake, "daily_customers")
    return read_table_at(facts.sparkSession, lake.path("daily_customers"), ["order_date", "category", "customers"])


def publish_load_profiles(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the stored value distributions of each load date."""
    replace_table(summaries.load_profiles(bronze), lake, "load_profiles")
    return read_table_at(bronze.sparkSession, lake.path("load_profiles"), ["load_date", "measure", "n_values", "distribution"])


def score_bronze_reviews(bronze: DataFrame, lake: Lake, limit: int | None = None) -> DataFrame:
    """Score the cleaned orders of a bronze table and publish them.

    Whether there are any shows in the first complete bronze row, before any deduplication.
    """
    some = not cleaning.drop_incomplete(bronze).isEmpty()
    return publish_reviews(cleaning.clean_orders(bronze), lake, limit, some)


def publish_reviews(silver: DataFrame, lake: Lake, limit: int | None = None, some: bool | None = None) -> DataFrame:
    """Truncate-and-load the scored reviews and overwrite their JSONL export.

    An empty input leaves the stored table (and export) as they were; without
    a stored table the result is then empty. `some` tells whether there are
    orders, if that is known already.
    """
    spark = silver.sparkSession
    scored = reviews.enrich_reviews(silver, limit=limit)
    if some or some is None and not silver.isEmpty():
        replace_table(scored, lake, "ai_enriched_reviews")
        stored = read_table_at(spark, lake.path("ai_enriched_reviews"), SCORED_REVIEW_COLUMNS)
        write_jsonl(stored, lake.spare_path("ai_enriched_reviews_export"))
        lake.switch("ai_enriched_reviews_export")
    return read_or_empty(spark, lake.path("ai_enriched_reviews"), scored)


def _counts(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    rows = [(name, df.count()) for name, df in tables]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def refresh_all(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild silver, dimension, facts, daily sales and scored reviews, in order.

    Returns one row per table with the row count of the written table.
    Errors propagate; a second run writes the same tables.
    """
    spark = bronze.sparkSession
    silver = publish_silver(bronze, lake)
    dim = publish_dimension(silver, lake)
    facts = publish_facts(silver, lake, stored=True)
    daily = publish_daily_sales(facts, lake)
    scored = publish_reviews(silver, lake)
    return _counts(spark, list(zip(REFRESH_ORDER, (silver, dim, facts, daily, scored))))


def build_and_check(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the four modelled tables, then run the key checks on what was written."""
    silver = publish_silver(bronze, lake)
    dim = publish_dimension(silver, lake)
    facts = publish_facts(silver, lake, stored=True)
    publish_daily_sales(facts, lake)
    return quality.quality_report({"orders_cleaned": silver, "fact_orders": facts, "dim_products": dim})


def load_event_files(lines: DataFrame, lake: Lake, load_time: dt.datetime) -> DataFrame:
    """Append every valid buffered line to bronze, stamped ``load_time``.

    Any invalid non-blank line fails the whole load and nothing is appended
    (the check runs inside the write job, whose output is then discarded).
    """
    parsed = ev.parse_event_lines(lines)
    append_bronze(ev.stamp_ingestion(ev.events_or_fail(parsed), load_time), lake.path("raw_orders"))
    return read_bronze_at(lines.sparkSession, lake)


def quarantine_event_lines(lines: DataFrame, lake: Lake, load_time: dt.datetime) -> DataFrame:
    """Append valid lines to bronze and write invalid ones to a quarantine table.

    The lines are parsed once and the parse is checkpointed to the shared
    folder, so the two writes do not parse twice and a lost executor does
    not send the job back to the raw lines.
    """
    parsed = ev.parse_event_lines(lines).checkpoint()
    append_bronze(ev.stamp_ingestion(ev.valid_events(parsed), load_time), lake.path("raw_orders"))
    ev.invalid_lines(parsed).write.mode("append").parquet(lake.path("quarantine_event_lines"))
    return read_table_at(lines.sparkSession, lake.path("quarantine_event_lines"), QUARANTINE_LINE_COLUMNS)


def read_bronze_at(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored bronze table with its load date; a table that has had no rows yet is empty."""
    return spark.read.schema(STORED_BRONZE_SCHEMA).parquet(lake.path("raw_orders")).select(*STORED_BRONZE_SCHEMA.names)


def compact_bronze(spark: SparkSession, lake: Lake, compacted: Lake) -> DataFrame:
    """Rewrite bronze, grown by many small loads, into few clustered files per load date in another lake.

    Every row is kept as often as it occurs. The old table is only read, so a
    failed run loses nothing and can be repeated; readers move to the new lake
    once this returns.
    """
    write_table(read_bronze_at(spark, lake), compacted.path("raw_orders"), partition_by="ingestion_date", cluster_by=BRONZE_CLUSTERING)
    return read_bronze_at(spark, compacted)


def bronze_loaded_since(spark: SparkSession, lake: Lake, cutoff: dt.datetime) -> DataFrame:
    """Bronze rows loaded at or after ``cutoff``, in the 16 bronze columns.

    The filter on the ``ingestion_date`` partition column prunes every older
    load folder before any file is opened; the exact time filter then trims
    the first day.
    """
    rows = read_bronze_at(spark, lake).where(
        (F.col("ingestion_date") >= F.to_date(F.lit(cutoff).cast("timestamp")))
        & (F.col("ingestion_timestamp") >= F.lit(cutoff).cast("timestamp"))
    )
    return rows.select(*BRONZE_COLUMNS)


def bronze_loaded_before(spark: SparkSession, lake: Lake, cutoff: dt.datetime) -> DataFrame:
    """Bronze rows loaded before ``cutoff`` (older load folders only)."""
    rows = read_bronze_at(spark, lake).where(
        (F.col("ingestion_date") <= F.to_date(F.lit(cutoff).cast("timestamp")))
        & (F.col("ingestion_timestamp") < F.lit(cutoff).cast("timestamp"))
    )
    return rows.select(*BRONZE_COLUMNS)


def ingest_and_refresh(lines: DataFrame, messages: DataFrame, lake: Lake, load_time: dt.datetime) -> DataFrame:
    """Load the buffer and the broker backlog into bronze, then refresh everything.

    Valid lines (repeats kept) and one row per valid message ID are appended
    with one load time; invalid lines and payloads are quarantined. Returns
    row counts of bronze and the five rebuilt tables.
    """
    spark = lines.sparkSession
    parsed_lines = ev.parse_event_lines(lines).checkpoint()
    parsed_msgs = msg.parse_messages(msg.first_deliveries(messages)).checkpoint()
    new_events = ev.valid_events(parsed_lines).unionByName(msg.valid_message_events(parsed_msgs))
    append_bronze(ev.stamp_ingestion(new_events, load_time), lake.path("raw_orders"))
    ev.invalid_lines(parsed_lines).write.mode("append").parquet(lake.path("quarantine_event_lines"))
    msg.invalid_messages(parsed_msgs).write.mode("append").parquet(lake.path("quarantine_messages"))
    bronze = read_bronze_at(spark, lake)
    counts = refresh_all(bronze.select(*BRONZE_COLUMNS), lake)
    return _counts(spark, [("raw_orders", bronze)]).unionByName(counts)


def replay_event_buffer(lines: DataFrame, lake: Lake, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Append the valid buffer lines twice (at ``t1`` then ``t2``) and rebuild silver.

    No watermark is applied: late events keep their own order date.
    """
    events = ev.valid_events(ev.parse_event_lines(lines)).checkpoint()
    for stamp in (t1, t2):
        append_bronze(ev.stamp_ingestion(events, stamp), lake.path("raw_orders"))
    bronze = read_bronze_at(lines.sparkSession, lake).select(*BRONZE_COLUMNS)
    return publish_silver(bronze, lake)


def latest_load_time(bronze: DataFrame) -> dt.datetime:
    """The newest ingestion time in bronze (one aggregate row)."""
    return bronze.agg(F.max("ingestion_timestamp")).first()[0]


def batch_label(new_bronze: DataFrame) -> str:
    """A stable name for a bronze batch: its first and last load time and row count."""
    row = new_bronze.agg(
        F.min(F.unix_micros("ingestion_timestamp")), F.max(F.unix_micros("ingestion_timestamp")), F.count(F.lit(1))
    ).first()
    return f"{row[0]}-{row[1]}-{row[2]}"


def _merge_into_silver(new_bronze: DataFrame, lake: Lake) -> DataFrame:
    """Merge a batch into stored silver; returns the touched dates (logged per batch)."""
    spark = new_bronze.sparkSession
    path = lake.path("orders_cleaned")
    stored = read_table_at(spark, path, SILVER_COLUMNS)
    log = f"{lake.path('merge_log')}/batch={batch_label(new_bronze)}"
    return incremental.merge_into(
        spark, path, stored, incremental.silver_candidates(new_bronze), "order_id", cleaning.VERSION_ORDER, "order_date", log,
        ("category", "customer_id"),
    )


def merge_orders_incremental(new_bronze: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a batch of bronze rows into the stored silver table.

    Only order dates whose rows change are rewritten, including the old date
    of a moved order; the result equals a full rebuild over all rows, and
    merging the same batch again changes nothing (or, after an interrupted
    attempt, finishes its work).
    """
    _merge_into_silver(new_bronze, lake)
    return read_table_at(new_bronze.sparkSession, lake.path("orders_cleaned"), SILVER_COLUMNS)


def refresh_daily_sales_incremental(new_bronze: DataFrame, lake: Lake) -> DataFrame:
    """Merge a bronze batch into silver, then recompute daily sales of touched dates only."""
    spark = new_bronze.sparkSession
    touched = _merge_into_silver(new_bronze, lake)
    silver = read_table_at(spark, lake.path("orders_cleaned"), SILVER_COLUMNS)
    daily = incremental.daily_sales_for_dates(silver, touched)
    incremental.write_touched_dates(spark, daily, touched, lake.path("agg_daily_sales"), DAILY_SALES_COLUMNS,
                                    "order_date", ("category",))
    return read_table_at(spark, lake.path("agg_daily_sales"), DAILY_SALES_COLUMNS)
