"""Writers: partitioned and clustered Parquet tables, bronze appends, JSONL.

A partitioned table is rebalanced on its day column before it is written:
adaptive execution then sizes the write tasks from the measured data,
splitting a heavy day over several tasks and merging light days into one,
so each task writes few day folders with files near the advisory size.
Within each task rows are sorted by day and the clustering columns, so
Parquet min/max statistics let readers skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.lake import Lake

BRONZE_CLUSTERING = ("category", "customer_id")

JSON_WRITE_OPTIONS = {
    # Keep microseconds and the UTC offset, and write nulls explicitly.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}
#: Compressed files are read by one task each, so they are kept short.
JSON_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def clustered(df: DataFrame, partition_by: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance on the day column (skew-split by adaptive execution) and sort within each task."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *cluster_by)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
    by_day: bool = False,
) -> None:
    """Write a Parquet table, laid out by day and clustering columns if given.

    With ``by_day`` the rows come from a stored table with the same day folders:
    each task reads few days already, so the rows are sorted but not shuffled.
    """
    if partition_by and by_day:
        df.sortWithinPartitions(partition_by, *cluster_by).write.mode(mode).partitionBy(partition_by).parquet(path)
    elif partition_by:
        clustered(df, partition_by, cluster_by).write.mode(mode).partitionBy(partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def replace_table(df: DataFrame, lake: Lake, table: str, partition_by: str | None = None, cluster_by: Sequence[str] = (),
                  by_day: bool = False) -> None:
    """Replace all rows of a table at once; if the write fails, the old rows stay."""
    write_table(df, lake.spare_path(table), partition_by=partition_by, cluster_by=cluster_by, by_day=by_day)
    lake.switch(table)


def read_table_at(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written table back in its declared column order.

    Partition columns are stored in folder names and come back last, so the
    order is restored explicitly.
    """
    return spark.read.parquet(path).select(*columns)


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table at ``path``, or an empty frame shaped like ``like`` if there is none.

    Any other failure is raised: a merge over a table that can't be read would replace its rows.
    """
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def append_bronze(events: DataFrame, path: str) -> None:
    """Append stamped events to bronze: by load date, clustered on category and customer.

    Duplicates are appended as they are. The first append creates the table
    folder, also for an empty batch, which writes no partition.
    """
    write_table(events, path, mode="append", partition_by="ingestion_date", cluster_by=BRONZE_CLUSTERING)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per line (nulls kept, microsecond timestamps) to gzip files.

    Field names and repeated texts make plain lines about ten times as large as the same Parquet rows.
    """
    df.write.mode(mode).options(**JSON_WRITE_OPTIONS, **JSON_FILE_OPTIONS).json(path)
