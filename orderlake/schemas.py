"""Column layouts of the order-event tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# The 15 fields of one order event, in order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("rating", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingestion_source", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Bronze: the event fields plus the load time, in the stored column order.
BRONZE_COLUMNS = EVENT_COLUMNS[:14] + ["ingestion_timestamp", "ingestion_source"]
BRONZE_SCHEMA = T.StructType(
    [EVENT_SCHEMA[c] if c != "ingestion_timestamp" else T.StructField(c, T.TimestampType()) for c in BRONZE_COLUMNS]
)

# Bronze as stored: partitioned by the UTC date of the load time.
STORED_BRONZE_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("ingestion_date", T.DateType())])

SILVER_COLUMNS = [
    "event_id", "order_id", "customer_id", "product_id", "product_name", "category",
    "unit_price", "quantity", "total_amount", "rating", "review_text", "customer_city",
    "payment_method", "event_timestamp", "order_date", "ingestion_timestamp", "ingestion_source",
]

# Versions of the cleaned orders with the load times between which they were current.
HISTORY_COLUMNS = ["order_id", "valid_from", "valid_to"] + [
    c for c in SILVER_COLUMNS if c not in ("order_id", "ingestion_timestamp")
]

FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "category", "order_date", "unit_price",
    "quantity", "total_amount", "rating", "review_text", "payment_method", "customer_city",
]

DAILY_SALES_COLUMNS = [
    "order_date", "category", "total_orders", "unique_customers", "total_units_sold",
    "total_revenue", "avg_order_value", "avg_customer_rating",
]

SCORED_REVIEW_COLUMNS = [
    "order_id", "customer_id", "rating", "review_text", "ai_sentiment",
    "ai_confidence_score", "anomaly_flag", "anomaly_reason", "model_version",
]
