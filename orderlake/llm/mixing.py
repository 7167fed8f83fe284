"""Mixing documents of several sources to target weights.

A source's target is its share of all words by weight, at most `MAX_REPEATS`
times its own words; what a capped source leaves goes to the others by weight.
A document is taken as often as its source fits whole into the target, and once
more if its hash lies under the source's threshold. Thresholds come from word
sums by source and hash bucket: only the bucket in which the budget runs out is
split further, so nothing is sorted and no source gathers in one task.

Nulls and edge cases: a null source is a source of its own, last in order; a
null or empty text has size 0 and is taken like any other; repeated rows share
their hash and are taken together; extra columns pass through; an empty table
gives an empty mix. All of it is DataFrame code, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

#: A hash has 63 bits: 12 choose the bucket, 12 more the bucket inside it.
COARSE_SHIFT, FINE_SHIFT, BUCKETS = 51, 39, 4096

#: A plan of at most so many sources (some megabytes) goes to every task; a longer one is joined by shuffling.
BROADCAST_SOURCES = 50_000

WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"


def word_count(text: str = "text"):
    return F.expr(f"cast(coalesce(regexp_count(`{text}`, '{WORD}'), 0) as bigint)")


def position(key: str = "doc_id"):
    """A document's fixed place between 0 and 2^63 - 1."""
    return F.xxhash64(F.lit("mix"), F.col(f"`{key}`")).bitwiseAND(F.lit((1 << 63) - 1))


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of (source, source_size) rows, one per source; weights repeat in code point order of the sources.

    Sources fill up in the order of cap by weight, so the level at which the
    remaining ones share by weight follows from running sums.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("room", "place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rows = (
        totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("room"), F.col("level")),
                                      F.when(F.col("level") <= F.col("room"), F.struct("room", "place"))).over(everything))
    )
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def _boundary(sums: DataFrame, bucket: str, budget: str) -> DataFrame:
    """Of each source the bucket in which its budget runs out, with the budget left there."""
    order = Window.partitionBy("source").orderBy(bucket)
    return (
        sums.withColumn("before", F.sum("size").over(order) - F.col("size"))
        .where((F.col("before") < F.col(budget)) & (F.col("before") + F.col("size") >= F.col(budget)))
        .select("source", bucket, (F.col(budget) - F.col("before")).alias(budget))
    )


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size, target, whole copies and the last hash that gets one more, from (source, size, position) rows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(totals, weights, max_repeats)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
        .withColumn("budget", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))),
        "mixing-targets",
    )
    coarse = F.shiftright("position", COARSE_SHIFT).alias("coarse")
    fine = (F.shiftright("position", FINE_SHIFT) % BUCKETS).alias("fine")
    summed = sizes.groupBy("source", coarse).agg(F.sum("size").alias("size"))
    first = _boundary(_with(summed, targets.select("source", "budget")), "coarse", "budget")
    inside = _with(sizes.select("*", coarse), first, "coarse")
    second = _boundary(
        inside.groupBy("source", "coarse", fine).agg(F.sum("size").alias("size"), F.first("budget").alias("budget")), "fine", "budget",
    )
    last = _with(inside.drop("budget").select("*", fine), second, "fine")
    order = Window.partitionBy("source").orderBy("position")
    limits = (
        last.groupBy("source", "position").agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
        .withColumn("middle", F.sum("size").over(order) - F.col("size") / 2)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("budget"), F.col("position"))), F.min("position") - 1).alias("last_extra"))
    )
    plan = targets.alias("t").join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        "t.source", "source_size", "target", "copies", F.coalesce("last_extra", F.lit(-1)).alias("last_extra"),
    )
    plan = stored(plan, "mixing-plan")
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _with(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Join on the source, which may be null, and further keys."""
    on = F.col("a.source").eqNullSafe(F.col("b.source"))
    for k in keys:
        on = on & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    return rows.alias("a").join(other.alias("b"), on).select("a.*", *[f"b.{c}" for c in other.columns if c not in ("source", *keys)])


def _taken():
    return (F.col("p.copies") + (F.col("position") <= F.col("p.last_extra")).cast("int")).cast("int")


def mix_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For every document how many of its words the mix takes, repeats counted."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), position().alias("position")), "mixing-sizes")
    plan = mixing_plan(sizes, weights, max_repeats)
    return sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).select(
        "s.doc_id", "s.size", "p.source_size", "p.target", (F.col("s.size") * _taken()).alias("taken"),
        "s.source", _taken().alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix with their own columns; one taken twice or three times stands in as many rows."""
    sizes = stored(docs.select("source", word_count().alias("size"), position().alias("position")), "mixing-sizes")
    plan = mixing_plan(sizes, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), position().alias("position"))
    taken = rows.join(plan.alias("p"), rows["source"].eqNullSafe(F.col("p.source"))).select("row", _taken().alias("copies"))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that the sources come near their target shares of words."""
    return mix_sizes(read_table(spark, data_dir, "documents"))
