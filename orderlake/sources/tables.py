"""Scans of the stored input tables (one Parquet dataset per table).

Selecting the needed columns right after the scan lets Catalyst prune the
Parquet read to those columns; filters placed on the result are pushed into
the scan as Parquet predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BRONZE_COLUMNS

INPUT_TABLES = ("raw_orders", "event_lines", "order_messages", "product_catalog", "review_audits")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table by name under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze order events, in their 16 stored columns."""
    return read_table(spark, root, "raw_orders").select(*BRONZE_COLUMNS)


def read_event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def read_order_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_messages")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def read_audits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_audits")
