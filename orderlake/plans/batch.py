"""Batch queries over the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, customers, marts, names, profiling, quality, reviews
from orderlake.session import configure
from orderlake.sources.tables import read_audits, read_bronze, read_catalog, read_order_messages

CAPPED_REVIEWS = 50


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze(configure(spark), data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(_bronze(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_order_facts(_silver(spark, data_dir))


# -- cleaning -----------------------------------------------------------------

def drop_incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with both an order ID and an event time."""
    return cleaning.drop_incomplete(_bronze(spark, data_dir))


def latest_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete version of each order, raw columns."""
    return cleaning.latest_order_version(_bronze(spark, data_dir))


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row normalised, nothing filtered."""
    return cleaning.normalize_orders(_bronze(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table (silver), computed without writing."""
    return _silver(spark, data_dir)


# -- gold ---------------------------------------------------------------------

def build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_product_dimension(_silver(spark, data_dir))


def build_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_daily_sales(_facts(spark, data_dir))


def executive_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and revenue per customer by day and category.

    The result is also published as the replaceable view
    ``vw_executive_sales_kpis``; nothing is written.
    """
    kpis = marts.executive_sales_kpis(marts.build_daily_sales(_facts(spark, data_dir)))
    kpis.createOrReplaceTempView("vw_executive_sales_kpis")
    return kpis


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_sales_summary(_silver(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_customers_by_revenue(_facts(spark, data_dir), k=100)


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_order_gaps(_facts(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(_facts(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.unknown_products(_facts(spark, data_dir), read_catalog(spark, data_dir))


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.amount_consistency_check(_facts(spark, data_dir))


def catalog_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.catalog_price_check(_facts(spark, data_dir), read_catalog(spark, data_dir))


# -- reviews ------------------------------------------------------------------

def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.score_bronze_sentiment(_bronze(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.flag_bronze_anomalies(_bronze(spark, data_dir))


def enrich_reviews_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned order scored, without writing the scored table."""
    return reviews.enrich_reviews(_silver(spark, data_dir))


def capped_review_scoring_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.enrich_reviews(_silver(spark, data_dir), limit=CAPPED_REVIEWS)


def orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order fact; the first 50 orders carry their review scores."""
    return reviews.score_first_orders(_facts(spark, data_dir), _bronze(spark, data_dir), CAPPED_REVIEWS)


def customer_sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment view over all scored orders, published as a named view."""
    facts = _facts(spark, data_dir)
    view = reviews.breakdown_of_scored(reviews.score_in_place(facts))
    view.createOrReplaceTempView("vw_customer_sentiment_breakdown")
    return view


def customer_sentiment_breakdown_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment breakdown when only the first 50 orders are scored."""
    return reviews.breakdown_of_scored(orders_with_reviews(spark, data_dir))


def daily_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every cleaned order, dated by the order's own date."""
    return reviews.daily_sentiment_of_dated(reviews.score_in_place(_silver(spark, data_dir)))


def suspicious_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.suspicious_of_scored(reviews.score_in_place(_facts(spark, data_dir)))


# -- quality ------------------------------------------------------------------

def check_unique_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_bronze(spark, data_dir), "order_id")


def check_null_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_bronze(spark, data_dir), "order_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven key checks on tables built from bronze, publishing nothing.

    The checks need three key columns of the cleaned orders, which
    `current_keys` deduplicates in a shuffle that all seven share. The facts
    carry the cleaned orders' keys unchanged and the dimension groups them by
    product.
    """
    keys = cleaning.current_keys(_bronze(spark, data_dir))
    tables = {
        "orders_cleaned": keys,
        "fact_orders": keys.select("order_id", "customer_id", "product_id"),
        "dim_products": keys.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders")),
    }
    return quality.quality_report(tables)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(_bronze(spark, data_dir))


# -- profiles -----------------------------------------------------------------

def bronze_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.bronze_load_health(_bronze(spark, data_dir))


def duplicate_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_bronze_rows(_bronze(spark, data_dir))


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_versions(_bronze(spark, data_dir))


def moved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.moved_orders(_bronze(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.event_lateness_profile(_bronze(spark, data_dir), threshold_seconds=3600.0)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_spelling_variants(_bronze(spark, data_dir))


def replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.replayed_loads(_bronze(spark, data_dir))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.message_redeliveries(read_order_messages(configure(spark), data_dir))


def audit_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import audits

    return audits.audit_disagreements(read_audits(configure(spark), data_dir))


def rules_vs_audit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import audits

    return audits.rules_vs_audit_agreement(read_audits(configure(spark), data_dir), _bronze(spark, data_dir))


# -- approximate aggregates, models and segments ---------------------------------

def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import approx

    return approx.approx_daily_unique_customers(_facts(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import approx

    return approx.approx_order_value_quantiles(_facts(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import approx

    return approx.top_products(_facts(spark, data_dir))


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import models

    return models.review_sentiment_model(_bronze(spark, data_dir), read_audits(spark, data_dir), seed=42)


def suspicious_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import models

    return models.suspicious_review_model(_bronze(spark, data_dir), read_audits(spark, data_dir), seed=42)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlake.operators import segments

    return segments.customer_segments(_facts(spark, data_dir), k=4, seed=42)


def catalog_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by the catalogue's clean category."""
    return marts.catalog_category_sales(_facts(spark, data_dir), read_catalog(spark, data_dir))


def late_event_restatement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, how much of its final revenue was loaded over a day late."""
    return marts.late_revenue_share(_silver(spark, data_dir), after_days=1)


def recover_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without a known product ID, matched to the catalogue by name."""
    return names.recover_product_ids(_silver(spark, data_dir), read_catalog(spark, data_dir), max_edits=2)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by date, category, city and payment method, with all subtotals."""
    return marts.sales_cube(_facts(spark, data_dir))
