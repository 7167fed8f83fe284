"""Human review audits: label conflicts, rule agreement and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.scoring import anomaly_columns, default_rating, default_text, sentiment_columns


def audit_disagreements(audits: DataFrame) -> DataFrame:
    """Events audited at least twice whose sentiment or risk labels differ."""
    per_event = audits.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_audits"),
        F.count_distinct("sentiment_label").alias("n_sentiment_labels"),
        F.count_distinct("risk_label").alias("n_risk_labels"),
    )
    return per_event.where(
        (F.col("n_audits") >= 2) & ((F.col("n_sentiment_labels") > 1) | (F.col("n_risk_labels") > 1))
    )


def latest_event_copies(bronze: DataFrame) -> DataFrame:
    """Each event ID's latest-loaded copy (copies within one load are identical)."""
    w = Window.partitionBy("event_id").orderBy(F.col("ingestion_timestamp").desc())
    return bronze.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rule_labels(events: DataFrame) -> DataFrame:
    """Rule sentiment and risk flag of each event's defaulted review."""
    text, rating = default_text(F.col("review_text")), default_rating(F.col("rating"))
    sentiment, _ = sentiment_columns(text, rating)
    flag, _ = anomaly_columns(text, rating)
    return events.select("event_id", sentiment.alias("ai_sentiment"), flag.alias("anomaly_flag"))


def rules_vs_audit_agreement(audits: DataFrame, bronze: DataFrame) -> DataFrame:
    """Confusion counts of human labels against rule labels, per label kind.

    Bronze is first reduced to audited events with a semi-join, so only
    their copies are ranked; the ranking reuses the join's partitioning.
    """
    audited = bronze.select("event_id", "ingestion_timestamp", "rating", "review_text").join(
        audits.select("event_id").distinct(), "event_id", "left_semi"
    )
    events = rule_labels(latest_event_copies(audited))
    matched = audits.select("event_id", "sentiment_label", "risk_label").join(events, "event_id", "inner")
    pairs = F.array(
        F.struct(F.lit("sentiment").alias("label_kind"), F.col("sentiment_label").alias("human_label"),
                 F.col("ai_sentiment").alias("rule_label")),
        F.struct(F.lit("risk").alias("label_kind"), F.col("risk_label").alias("human_label"),
                 F.col("anomaly_flag").alias("rule_label")),
    )
    return (
        matched.select(F.inline(pairs))
        .groupBy("label_kind", "human_label", "rule_label")
        .agg(F.count(F.lit(1)).alias("n_audits"))
    )


def sample_orders_for_audit(silver: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``k`` reviewed orders per order date, each equally likely.

    Every order gets a pseudo-random key from (seed, order ID); the ``k``
    smallest keys of a date form a uniform sample. Spark evaluates the
    per-date top-k before the shuffle, so a busy date never moves whole.
    """
    eligible = silver.where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
    key = F.xxhash64(F.lit(seed), F.col("order_id"))
    w = Window.partitionBy("order_date").orderBy(key, F.col("order_id"))
    return (
        eligible.select("order_id", "order_date")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .drop("_rn")
    )
