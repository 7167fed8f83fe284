"""Reporting views over the stored gold tables, under session names or lasting ones, and the review reader."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlake.operators import marts, reviews
from orderlake.plans.jobs import DIM_COLUMNS, REFRESH_ORDER, refresh_all
from orderlake.schemas import DAILY_SALES_COLUMNS, FACT_COLUMNS, MONEY, SCORED_REVIEW_COLUMNS, SILVER_COLUMNS
from orderlake.sources import events as ev
from orderlake.sources.lake import Lake

REVIEW_FIELDS = ["order_id", "customer_id", "rating", "review_text"]

#: The reporting views as the catalogue keeps them, over the named tables of a database.
#: Revenue per customer is rounded to cents from the exact quotient, halves away from zero.
REPORTING_VIEWS = {
    "vw_executive_sales_kpis": """
        SELECT order_date, category, total_orders, unique_customers, total_units_sold, total_revenue, avg_order_value, avg_customer_rating,
          CASE WHEN unique_customers > 0 THEN CAST(CAST(sign(total_revenue) * ((
              CAST(abs(total_revenue) AS DECIMAL(33,9)) * CAST(200 AS DECIMAL(3,0)) + CAST(unique_customers AS DECIMAL(19,0))
            ) DIV CAST(2 * unique_customers AS DECIMAL(20,0))) AS DECIMAL(29,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,9)) END AS revenue_per_customer
        FROM {database}.agg_daily_sales""",
    "vw_customer_sentiment_breakdown": """
        SELECT order_date, category, payment_method, ai_sentiment, anomaly_flag, count(f.order_id) AS total_orders,
          CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue, avg(f.rating) AS avg_rating, avg(ai_confidence_score) AS avg_ai_confidence
        FROM {database}.fact_orders f LEFT JOIN {database}.ai_enriched_reviews s ON f.order_id = s.order_id
        GROUP BY order_date, category, payment_method, ai_sentiment, anomaly_flag""",
}


def publish_reporting_views(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild all tables under their names in the lake's database, and define both reporting views over them.

    A name moves to a rebuilt table's rows once they are complete, so that a
    reader always finds a whole version, also during a rebuild or after a failed
    one. Names last as long as the catalogue: with a metastore, beyond the
    application. Returns each name's row count and revenue, read by name.
    """
    spark = bronze.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database}")
    refresh_all(bronze, lake)
    for name, query in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {lake.database}.{name} AS {query.format(database=lake.database)}")
    found = []
    for name in (*REFRESH_ORDER, *REPORTING_VIEWS):
        rows = spark.table(f"{lake.database}.{name}")
        revenue = next((F.sum(c) for c in ("total_amount", "total_revenue") if c in rows.columns), F.lit(None))
        found.append(rows.agg(F.lit(name).alias("published_name"), F.count(F.lit(1)).alias("n_rows"), revenue.cast(MONEY).alias("total_revenue")))
    return reduce(DataFrame.unionAll, found)


def register_views(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Publish the executive KPI view and the sentiment breakdown view.

    Both are lazy plans over the stored gold tables, registered as
    replaceable named views ``vw_executive_sales_kpis`` and
    ``vw_customer_sentiment_breakdown``.
    """
    daily = spark.read.parquet(lake.path("agg_daily_sales")).select(*DAILY_SALES_COLUMNS)
    facts = spark.read.parquet(lake.path("fact_orders")).select(*FACT_COLUMNS)
    scores = spark.read.parquet(lake.path("ai_enriched_reviews")).select(*SCORED_REVIEW_COLUMNS)
    views = {
        "vw_executive_sales_kpis": marts.executive_sales_kpis(daily),
        "vw_customer_sentiment_breakdown": reviews.sentiment_breakdown(facts, scores),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def read_reviews(spark: SparkSession, lake: Lake, buffer_lines: DataFrame) -> DataFrame:
    """Review fields for scoring: from the cleaned table, or from the raw buffer when it is missing.

    The fallback is uncleaned and keeps repeated lines, so it is only used
    when the cleaned table does not exist; any other error is raised.
    """
    try:
        return spark.read.parquet(lake.path("orders_cleaned")).select(*REVIEW_FIELDS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return ev.review_fields_from_lines(buffer_lines)


def dimension(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path("dim_products")).select(*DIM_COLUMNS)


def silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.path("orders_cleaned")).select(*SILVER_COLUMNS)
