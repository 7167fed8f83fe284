"""Every version an order ever had, with the load times between which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import drop_incomplete, latest_per_key, normalize_orders, version_rank
from orderlake.schemas import HISTORY_COLUMNS, SILVER_COLUMNS


def order_history(bronze: DataFrame) -> DataFrame:
    """One row per version of a cleaned order, valid from a load time until the next version's (null: still current).

    The newest complete row of an order within a load is its state from that
    load on. A load that repeats the current state opens no version; an older
    state that returns after another one does. Rows with
    ``valid_from <= T`` and ``valid_to`` null or later than T are the cleaned
    orders as of load time T. All steps need an order's rows together, so they
    are shuffled once, before the states are made.
    """
    by_order = drop_incomplete(bronze).repartition("order_id")
    by_load = latest_per_key(by_order, ("order_id", "ingestion_timestamp"), version_rank(("event_timestamp", "event_id")))
    states = normalize_orders(by_load).withColumn(
        "state", F.struct(*[c for c in SILVER_COLUMNS if c not in ("order_id", "ingestion_timestamp")])
    )
    loads = Window.partitionBy("order_id").orderBy("ingestion_timestamp")
    opened = states.withColumn("first", F.row_number().over(loads) == 1).withColumn("before", F.lag("state").over(loads))
    versions = opened.where(F.col("first") | ~F.col("state").eqNullSafe(F.col("before")))
    return versions.withColumn("valid_from", F.col("ingestion_timestamp")).withColumn(
        "valid_to", F.lead("ingestion_timestamp").over(loads)
    ).select(*HISTORY_COLUMNS)
