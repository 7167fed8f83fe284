"""Review scoring and the reports built on it.

Scoring is one projection of built-in string expressions (no Python UDF),
so it stays inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.scoring import (
    MODEL_VERSION,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SUSPICIOUS,
    anomaly_columns,
    default_rating,
    default_text,
    sentiment_columns,
)
from orderlake.operators.cleaning import drop_incomplete
from orderlake.schemas import FACT_COLUMNS, MONEY, SCORED_REVIEW_COLUMNS

SCORE_COLUMNS = ["ai_sentiment", "ai_confidence_score", "anomaly_flag", "anomaly_reason", "model_version"]


def default_review_fields(df: DataFrame) -> DataFrame:
    """A missing rating becomes 3 and a missing review text ''."""
    return df.withColumn("rating", default_rating(F.col("rating"))).withColumn(
        "review_text", default_text(F.col("review_text"))
    )


def score_sentiment(df: DataFrame, text: str = "review_text", rating: str = "rating") -> DataFrame:
    """Add ``ai_sentiment`` and ``ai_confidence_score`` (inputs defaulted first)."""
    sentiment, confidence = sentiment_columns(default_text(F.col(text)), default_rating(F.col(rating)))
    return df.withColumn("ai_sentiment", sentiment).withColumn("ai_confidence_score", confidence)


def flag_anomalies(df: DataFrame, text: str = "review_text", rating: str = "rating") -> DataFrame:
    """Add ``anomaly_flag`` and ``anomaly_reason``, independently of sentiment."""
    flag, reason = anomaly_columns(default_text(F.col(text)), default_rating(F.col(rating)))
    return df.withColumn("anomaly_flag", flag).withColumn("anomaly_reason", reason)


def distinct_bronze_events(bronze: DataFrame) -> DataFrame:
    """One row per (event_id, ingestion_timestamp); such rows are exact copies."""
    return bronze.dropDuplicates(["event_id", "ingestion_timestamp"])


def score_bronze_sentiment(bronze: DataFrame) -> DataFrame:
    events = default_review_fields(distinct_bronze_events(bronze).select(
        "event_id", "ingestion_timestamp", "rating", "review_text"))
    return score_sentiment(events).select(
        "event_id", "ingestion_timestamp", "rating", "ai_sentiment", "ai_confidence_score")


def flag_bronze_anomalies(bronze: DataFrame) -> DataFrame:
    events = distinct_bronze_events(bronze).select("event_id", "ingestion_timestamp", "rating", "review_text")
    return flag_anomalies(events).select("event_id", "ingestion_timestamp", "anomaly_flag", "anomaly_reason")


def enrich_reviews(silver: DataFrame, limit: int | None = None, model_version: str = MODEL_VERSION) -> DataFrame:
    """Score cleaned orders: one row per order, in the 9 scored-review columns.

    With ``limit`` only the ``limit`` smallest order IDs are scored; Spark
    plans that as a per-partition top-n, so no global sort happens.
    """
    rows = silver.select("order_id", "customer_id", "rating", "review_text")
    if limit is not None:
        rows = rows.orderBy("order_id").limit(limit)
    scored = flag_anomalies(score_sentiment(default_review_fields(rows)))
    return scored.withColumn("model_version", F.lit(model_version)).select(*SCORED_REVIEW_COLUMNS)


def score_in_place(df: DataFrame, model_version: str = MODEL_VERSION) -> DataFrame:
    """Add the five score columns computed from the row's own rating and text.

    Scoring every cleaned order and joining the scores back to the facts on
    order ID gives exactly this, since both come from the same cleaned rows;
    scoring in place saves recomputing silver and the join's shuffle.
    """
    text, rating = default_text(F.col("review_text")), default_rating(F.col("rating"))
    sentiment, confidence = sentiment_columns(text, rating)
    flag, reason = anomaly_columns(text, rating)
    return df.select(
        "*", sentiment.alias("ai_sentiment"), confidence.alias("ai_confidence_score"), flag.alias("anomaly_flag"),
        reason.alias("anomaly_reason"), F.lit(model_version).alias("model_version"),
    )


def breakdown_of_scored(scored_facts: DataFrame) -> DataFrame:
    """The sentiment breakdown over facts that already carry their scores."""
    return scored_facts.groupBy("order_date", "category", "payment_method", "ai_sentiment", "anomaly_flag").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.avg("rating").alias("avg_rating"),
        F.avg("ai_confidence_score").alias("avg_ai_confidence"),
    )


def orders_with_reviews(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join of every fact row to its review scores on order ID.

    The scores' own customer, rating and text are dropped first so the fact
    values are kept. Spark picks the join from runtime sizes.
    """
    right = scores.select("order_id", *SCORE_COLUMNS)
    return facts.join(right, "order_id", "left").select(*FACT_COLUMNS, *SCORE_COLUMNS)


def score_first_orders(facts: DataFrame, bronze: DataFrame, limit: int) -> DataFrame:
    """The facts of ``bronze`` with scores for the ``limit`` smallest order IDs and nulls for the rest.

    Every complete bronze row's order is among the facts, so the smallest IDs
    come from bronze's key columns alone and the orders are deduplicated once.
    At most ``limit`` IDs are broadcast.
    """
    first = drop_incomplete(bronze).select("order_id").distinct().orderBy("order_id").limit(limit)
    marked = facts.join(F.broadcast(first.withColumn("_scored", F.lit(True))), "order_id", "left")
    return score_in_place(marked).select(
        *FACT_COLUMNS, *[F.when(F.col("_scored"), F.col(c)).alias(c) for c in SCORE_COLUMNS],
    )


def sentiment_breakdown(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Orders, revenue and means per day, category, payment method, sentiment and flag.

    Counts are of joined rows (a duplicated score row counts twice); means
    are unrounded; unscored orders form null-sentiment groups.
    """
    return breakdown_of_scored(orders_with_reviews(facts, scores))


def daily_review_sentiment(scores: DataFrame, silver: DataFrame) -> DataFrame:
    """Per order date: counts by sentiment and flag, and the mean confidence."""
    return daily_sentiment_of_dated(scores.join(silver.select("order_id", "order_date"), "order_id", "inner"))


def daily_sentiment_of_dated(dated: DataFrame) -> DataFrame:
    """Daily sentiment counts over scored rows that carry their order date."""
    s = F.col("ai_sentiment")
    return dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(s == POSITIVE, True)).alias("n_positive"),
        F.count(F.when(s == NEGATIVE, True)).alias("n_negative"),
        F.count(F.when(s == NEUTRAL, True)).alias("n_neutral"),
        F.count(F.when(F.col("anomaly_flag") == SUSPICIOUS, True)).alias("n_suspicious"),
        F.avg("ai_confidence_score").alias("avg_confidence"),
    )


def suspicious_orders_by_customer(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers with at least one suspicious order, with their totals."""
    joined = facts.select("order_id", "customer_id", "total_amount").where(F.col("customer_id").isNotNull()).join(
        scores.select("order_id", "anomaly_flag"), "order_id", "inner"
    )
    return suspicious_of_scored(joined)


def suspicious_of_scored(joined: DataFrame) -> DataFrame:
    """Per customer with a suspicious order, over facts carrying their flag."""
    joined = joined.where(F.col("customer_id").isNotNull())
    hit = F.col("anomaly_flag") == SUSPICIOUS
    per_customer = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(hit, True)).alias("n_suspicious"),
        F.sum(F.when(hit, F.col("total_amount"))).cast(MONEY).alias("suspicious_revenue"),
    )
    return per_customer.where(F.col("n_suspicious") > 0)
