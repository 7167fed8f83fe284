"""Small helpers for building typed test frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BRONZE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from ISO text."""
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def bronze_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A bronze frame; unspecified columns are null."""
    full = [tuple(r.get(f.name) for f in BRONZE_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)
