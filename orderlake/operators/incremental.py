"""Incremental maintenance of silver and daily sales, and restatement reports.

A new batch of bronze rows only touches the orders it carries. The merge
finds those orders' stored versions with a semi-join, re-ranks stored and
new versions together, and rewrites only the order dates whose rows
changed: the date a changed order now lands on and the date it left.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlake.operators import cleaning, marts
from orderlake.schemas import DAILY_SALES_COLUMNS, SILVER_COLUMNS
from orderlake.sources.sinks import clustered, read_or_empty

DAILY_MEASURES = DAILY_SALES_COLUMNS[2:]
# What daily sales need of an order.
SALES_INPUTS = ("order_date", "category", "customer_id", "quantity", "total_amount", "rating")


def stored_versions(stored: DataFrame, keys: DataFrame, key: str, partition_col: str | None) -> DataFrame:
    """Stored rows of the given keys.

    With a partition column, the days holding those keys are found first
    from the key column alone (the day comes from the folder name), and full
    rows are then read only from those days.
    """
    if partition_col is None:
        return stored.join(keys, key, "left_semi")
    days = stored.select(key, partition_col).join(keys, key, "left_semi").select(partition_col).distinct()
    return stored.where(in_partitions(days, partition_col)).join(keys, key, "left_semi")


def changed_rows(
    stored: DataFrame, candidates: DataFrame, key: str, version: Sequence[str], partition_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(candidate rows to write, stored rows to remove).

    ``candidates`` hold at most one row per key. Stored rows of the
    candidates' keys and the candidates are ranked together by the
    ``version`` columns (all descending), a stored row winning a tie, so
    re-applying a merged batch writes nothing. Every stored row of those keys
    that is not the final winner is removed: the replaced version of a
    changed row, and also a stale copy left behind by an interrupted earlier
    attempt, which a retry therefore heals.
    """
    columns = stored.columns
    hit = stored_versions(stored, candidates.select(key), key, partition_col)
    both = hit.withColumn("_stored", F.lit(True)).unionByName(
        candidates.select(*columns).withColumn("_stored", F.lit(False))
    )
    final = cleaning.latest_per_key(
        both, keys=(key,), order_by=[*cleaning.version_rank(version), F.col("_stored").desc()]
    )
    winners = final.where(~F.col("_stored")).drop("_stored")
    kept = final.where(F.col("_stored")).select(key, *version)
    displaced = hit.join(kept, [key, *version], "left_anti")
    return winners, displaced


def version_changes(
    stored: DataFrame, candidates: DataFrame, key: str, version: Sequence[str], partition_col: str
) -> DataFrame:
    """(key, version, partition) of the stored rows to remove (``_stored``) and of the candidates to write.

    It chooses as `changed_rows` does, but compares keys and versions only, so
    the other columns of stored rows are neither read nor shuffled for it.
    """
    columns = [key, *version, partition_col]
    both = stored.select(*columns, F.lit(True).alias("_stored")).unionByName(candidates.select(*columns, F.lit(False).alias("_stored")))
    same_key = Window.partitionBy(key)
    newest_first = same_key.orderBy(*cleaning.version_rank(version))
    ranked = both.withColumns({
        "_new": F.max(~F.col("_stored")).over(same_key),
        "_rank": F.rank().over(newest_first),
        "_first": F.row_number().over(same_key.orderBy(*cleaning.version_rank(version), F.col("_stored").desc())),
    }).where("_new")
    return ranked.where(F.when(F.col("_stored"), F.col("_rank") > 1).otherwise(F.col("_first") == 1)).select(*columns, "_stored")


def in_partitions(touched: DataFrame, partition_col: str):
    """A filter on the touched partition values, which Spark prunes folders with.

    The touched values are days, so the collected list is bounded by the
    calendar; a literal ``IN`` list lets the Parquet scan skip every other
    day folder (a join against the touched frame would read them all).
    """
    values = [r[0] for r in touched.select(partition_col).distinct().collect()]
    if not values:
        return F.lit(False)
    return F.col(partition_col).isin(values)


def merged_content(
    stored: DataFrame, candidates: DataFrame, changes: DataFrame, touched: DataFrame, key: str,
    version: Sequence[str], partition_col: str,
) -> DataFrame:
    """Full new content of the touched partitions: kept stored rows plus the winning candidates."""
    removed = changes.where("_stored").drop("_stored")
    kept = stored.where(in_partitions(touched, partition_col)).join(
        removed, [key, *version, partition_col], "left_anti"
    )
    winners = candidates.join(changes.where("not _stored").select(key), key, "left_semi")
    return kept.unionByName(winners.select(*stored.columns)).select(*stored.columns)


def merge_rows(
    stored: DataFrame, candidates: DataFrame, key: str, version: Sequence[str], partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """(new content of the touched partitions, the touched partition values).

    Writing the content over exactly the touched partitions (and clearing
    touched partitions left with no rows) gives the table a full rebuild
    would give.
    """
    changes = version_changes(stored, candidates, key, version, partition_col)
    touched = changes.select(partition_col).distinct().checkpoint()
    return merged_content(stored, candidates, changes, touched, key, version, partition_col), touched


def merge_into(
    spark: SparkSession, path: str, stored: DataFrame, candidates: DataFrame, key: str, version: Sequence[str],
    partition_col: str, log_path: str, cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    """Merge candidates (at most one per key) into the table at ``path``; returns the touched partitions.

    The touched partitions are first recorded in a per-batch log. A retried
    batch reads the log of its earlier attempt, so it rewrites (and refreshes
    downstream) every partition that attempt may have modified. The candidates
    and the comparison are worked out once and kept until the table is written.
    """
    candidates = candidates.persist()
    changes = version_changes(stored, candidates, key, version, partition_col).persist()
    try:
        touched = logged_touched(spark, changes.select(partition_col).distinct(), log_path)
        if not touched.isEmpty():
            content = merged_content(stored, candidates, changes, touched, key, version, partition_col)
            write_touched_dates(spark, content, touched, path, stored.columns, partition_col, cluster_by)
        return touched
    finally:
        changes.unpersist()
        candidates.unpersist()


def merge_orders(stored: DataFrame, new_bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a bronze batch into stored silver: (touched-date content, touched dates)."""
    return merge_rows(
        stored.select(*SILVER_COLUMNS), silver_candidates(new_bronze), "order_id", cleaning.VERSION_ORDER,
        "order_date",
    )


def silver_candidates(new_bronze: DataFrame) -> DataFrame:
    """The newest complete version per order within a bronze batch, normalised."""
    return cleaning.normalize_orders(cleaning.latest_order_version(new_bronze)).select(*SILVER_COLUMNS)


def write_touched_dates(
    spark: SparkSession, content: DataFrame, touched: DataFrame, path: str, table_columns: list[str],
    partition_col: str, cluster_by: tuple[str, ...] = (), by_day: bool = False,
) -> None:
    """Overwrite only the touched partitions of a day-partitioned Parquet table.

    Partitions that still hold rows are replaced by a dynamic partition
    overwrite, which removes old files only when all new ones are written; so
    the content may be read from the table itself, without a copy in between.
    A touched partition left empty is cleared with a static
    ``INSERT OVERWRITE ... PARTITION`` of no rows.

    With ``by_day`` the content comes from stored day folders alone, so its rows
    are sorted but not shuffled.
    """
    new = content.select(*table_columns)
    earlier = set(read_or_empty(spark, path, new).inputFiles())
    (
        (new.sortWithinPartitions(partition_col, *cluster_by) if by_day else clustered(new, partition_col, cluster_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    # A touched partition that got no rows still has its earlier files. These are few dates (bounded by the calendar).
    left = {f.rsplit("/", 2)[1] for f in earlier & set(read_or_empty(spark, path, new).inputFiles())}
    dates = [r[0] for r in touched.collect() if f"{partition_col}={r[0]}" in left]
    if not dates:
        return
    table = f"orderlake_merge_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in new.schema.fields if f.name != partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({ddl}, `{partition_col}` date) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    for d in dates:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = DATE'{d.isoformat()}') "
            f"SELECT * FROM (SELECT {empty}) WHERE false"
        )
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def logged_touched(spark: SparkSession, touched: DataFrame, log_path: str) -> DataFrame:
    """A batch's touched dates, merged with those logged by an earlier attempt.

    The dates are written to a small per-batch log before any table is
    modified, so when a batch is retried after a failure the downstream
    tables are still refreshed for every date the first attempt touched.
    """
    try:
        previous = spark.read.schema(touched.schema).parquet(log_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        previous = touched.limit(0)
    merged = touched.unionByName(previous).distinct().checkpoint()
    merged.write.mode("overwrite").parquet(log_path)
    return merged


def daily_sales_for_dates(silver: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily sales recomputed over the orders of the given dates only."""
    facts = marts.build_order_facts(silver.where(in_partitions(dates, "order_date")))
    return marts.build_daily_sales(facts)


def sales_before_and_after(bronze: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Daily sales as of the loads before ``cutoff``, and as of all loads.

    One aggregation by order finds both versions. They travel together, so
    the two results share its shuffle and bronze is read once.
    """
    rows = cleaning.normalize_orders(cleaning.drop_incomplete(bronze))
    earlier = F.col("ingestion_timestamp") < F.lit(cutoff)
    versions = rows.groupBy("order_id").agg(
        F.array(cleaning.newest(SALES_INPUTS, earlier), cleaning.newest(SALES_INPUTS)).alias("versions"),
    )
    before, after = (versions.select(F.col("versions")[k].alias("row")).where("row is not null").select("row.*") for k in (0, 1))
    return marts.build_daily_sales(before), marts.build_daily_sales(after)


def daily_sales_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily rows that differ between two builds, with before and after figures.

    Keys and measures compare null-safely; a row missing on one side differs.
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in DAILY_SALES_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in DAILY_SALES_COLUMNS])
    on = F.col("b_order_date").eqNullSafe(F.col("a_order_date")) & F.col("b_category").eqNullSafe(
        F.col("a_category")
    )
    joined = b.join(a, on, "full_outer")
    present_b, present_a = F.col("b_order_date").isNotNull(), F.col("a_order_date").isNotNull()
    same = present_b & present_a
    for m in DAILY_MEASURES:
        same = same & F.col(f"b_{m}").eqNullSafe(F.col(f"a_{m}"))
    return joined.where(~same).select(
        F.coalesce("a_order_date", "b_order_date").alias("order_date"),
        F.when(present_a, F.col("a_category")).otherwise(F.col("b_category")).alias("category"),
        F.col("b_total_orders").alias("before_orders"),
        F.col("a_total_orders").alias("after_orders"),
        F.col("b_total_revenue").alias("before_revenue"),
        F.col("a_total_revenue").alias("after_revenue"),
    )
