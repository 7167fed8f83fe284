"""Intermediate results as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new shared folder and read them back, so that later steps and retries don't compute them again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
