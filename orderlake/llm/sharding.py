"""Reproducible shuffling of a table into shards.

Rows are numbered without gaps in key order. A Feistel network permutes the
numbers; where it leaves the range it is applied again until the result falls
inside (cycle walking). The permuted number alone gives shard and slot, so any
row's place can be computed without the table, and shard sizes differ by at
most one row.

Nulls and edge cases: a null text has size 1 and the checksum of an empty one;
repeated rows get places of their own; extra columns are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.words import mix
from orderlake.sources.tables import read_table
from orderlake.session import shared_root

SHARDS = 16
ROUNDS = 6


def permuted(numbers: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """The place of each row number below `count` in a fixed permutation of range(count)."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * ROUNDS))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add `row_number` from 0 without gaps in the given order, and the number of rows.

    Rows are range-partitioned; only one count per partition leaves its task.
    """
    shared_root(rows.sparkSession)
    placed = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
        .withColumn("_part", F.shiftright("_at", 33))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).withColumn(
        "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)),
    )
    total = placed.count()
    number = (F.col("_first") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).alias("row_number")
    return placed.join(parts, "_part").select(*rows.columns, number), total


def sharded(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add shard and slot to every row; slots count from 0 without gaps in each shard."""
    with_numbers, total = numbered(rows, *order)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    placed = with_numbers.withColumn("place", place("row_number"))
    return placed.select(
        *rows.columns, (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"), "row_number",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts, with each document's size and checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.expr("octet_length(coalesce(text, '')) + 1L").alias("size"),
        F.expr("crc32(coalesce(text, ''))").alias("text_crc32"),
    )
    placed = sharded(docs, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
