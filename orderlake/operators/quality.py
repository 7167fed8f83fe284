"""Key checks (unique, not null) and column profiles, returned as data.

Failing checks are rows of a report, never exceptions, so a scheduled run
keeps going and the report can be stored and alerted on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import is_blank

UNIQUE, NOT_NULL = "unique", "not_null"

# The declared checks of the modelled tables: (table, column, check).
MODEL_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("orders_cleaned", "order_id", UNIQUE),
    ("orders_cleaned", "order_id", NOT_NULL),
    ("orders_cleaned", "customer_id", NOT_NULL),
    ("fact_orders", "order_id", UNIQUE),
    ("fact_orders", "order_id", NOT_NULL),
    ("dim_products", "product_id", UNIQUE),
    ("dim_products", "product_id", NOT_NULL),
)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value occurring in more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def _check_row(table: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(
    tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, str, str]] = MODEL_CHECKS
) -> DataFrame:
    """One row per check: failures (duplicate values or null rows) and passed.

    All checks form one plan; identical upstream shuffles are reused by
    Spark's exchange reuse, so a table read by several checks is scanned once
    per distinct plan fragment.
    """
    parts = []
    for table, column, check in checks:
        df = tables[table]
        if check == UNIQUE:
            failures = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
        elif check == NOT_NULL:
            failures = df.agg(F.count(F.when(F.col(column).isNull(), True)).alias("failures"))
        else:
            raise ValueError(f"unknown check {check!r}")
        parts.append(_check_row(table, column, check, failures))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, nulls (NaN is not null) and blank strings.

    One scan computes every count; the wide result row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count(F.when(c.isNull(), True)).alias(f"null__{field.name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(is_blank(c), True)).alias(f"blank__{field.name}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"blank__{field.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"null__{f.name}").alias("n_null"),
                F.col(f"blank__{f.name}").alias("n_blank"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select("n_rows", F.inline(rows)).select("column_name", "n_rows", "n_null", "n_blank")
