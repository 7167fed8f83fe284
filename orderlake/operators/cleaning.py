"""Bronze to silver: drop incomplete rows, keep one version per order, normalise.

The filter runs before deduplication so an incomplete newer row can never
displace a complete older one. Deduplication is a top-1-per-key window;
Spark plans it with ``WindowGroupLimit`` on both sides of the shuffle, so
each map task forwards at most one row per order even when one order ID
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import to_money
from orderlake.functions.text import trim_upper, trim_ws
from orderlake.schemas import SILVER_COLUMNS

# Version order of an order's rows: latest load first, then latest event
# time, then greatest event ID (rows equal in all three are exact copies).
VERSION_ORDER = ("ingestion_timestamp", "event_timestamp", "event_id")


def version_rank(columns: Sequence[str] = VERSION_ORDER) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows that carry both an order ID and an event time (blank IDs pass)."""
    return df.where(F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull())


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = ("order_id",), order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row per key under ``order_by`` (default: newest version)."""
    order = list(order_by) if order_by is not None else version_rank()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_order_version(bronze: DataFrame) -> DataFrame:
    """The most recently loaded complete version of each order, raw columns."""
    return latest_per_key(drop_incomplete(bronze))


def normalize_orders(df: DataFrame) -> DataFrame:
    """Normalise text, money and the order date row by row (no filtering)."""
    return df.select(
        "event_id",
        "order_id",
        "customer_id",
        "product_id",
        trim_upper(F.col("product_name")).alias("product_name"),
        trim_upper(F.col("category")).alias("category"),
        to_money(F.col("unit_price")).alias("unit_price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        to_money(F.col("total_amount")).alias("total_amount"),
        F.col("rating").cast("bigint").alias("rating"),
        trim_ws(F.col("review_text")).alias("review_text"),
        trim_ws(F.col("customer_city")).alias("customer_city"),
        trim_upper(F.col("payment_method")).alias("payment_method"),
        "event_timestamp",
        F.to_date("event_timestamp").alias("order_date"),
        "ingestion_timestamp",
        "ingestion_source",
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Silver: one current, normalised version per order ID."""
    return normalize_orders(latest_order_version(bronze)).select(*SILVER_COLUMNS)


def newest(columns: Sequence[str], only: Column | None = None) -> Column:
    """Aggregate: the given columns of a group's newest version, as one struct; `only` limits the versions."""
    version = F.struct(*VERSION_ORDER)
    return F.max_by(F.struct(*columns), version if only is None else F.when(only, version))


def current_keys(bronze: DataFrame) -> DataFrame:
    """Order, customer and product ID of each cleaned order.

    The three travel as one struct. Whichever of them a query reads, the
    shuffle is the same, so a plan that needs the keys several times runs it once.
    """
    keys = ("order_id", "customer_id", "product_id")
    return drop_incomplete(bronze).groupBy("order_id").agg(newest(keys).alias("keys")).select("keys.*")
