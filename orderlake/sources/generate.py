"""A reproducible synthetic order-event source, distributed over ``spark.range``.

Every draw is a hash of (seed, field, row number), so the same arguments give
the same rows on any cluster layout, and rows are generated in parallel
without a driver-side loop. Products are drawn from a catalogue DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.schemas import EVENT_COLUMNS

# Seven (rating, review text) pairs, from praise to complaint.
REVIEWS = (
    (3, "Colour differs a little from the picture"),
    (5, "My daughter wears the jacket every day"),
    (2, "The zip jams and the seam is coming loose"),
    (4, "Easy to assemble, instructions were clear"),
    (1, "Never switched on, please send the money back"),
    (4, "Battery lasts the whole weekend"),
    (3, "Smaller than I thought but usable"),
)
# Seven customer cities.
CITIES = ("Northbridge", "Eastmere", "Pellbrook", "Mirewood", "Stonehaven", "Larkfield", "Westcombe")
PAYMENT_METHODS = ("CREDIT_CARD", "PAYPAL", "APPLE_PAY", "CRYPTO")
SOURCE = "synthetic_generator_v1"


def _draw(seed: int, field: str) -> Column:
    """A uniform non-negative 63-bit integer per row, fixed by (seed, field, id)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")) % F.lit(2**62))


def _pick(seed: int, field: str, n: int) -> Column:
    return (_draw(seed, field) % F.lit(n)).cast("int")


def _uuid(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("event_id"), F.col("id").cast("string")))
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), F.concat(F.lit("4"), h.substr(14, 3)),
        F.concat(F.lit("8"), h.substr(18, 3)), h.substr(21, 12),
    )


def _numbered(products: DataFrame) -> DataFrame:
    """Number the products from 0 in the order of their IDs: each task's rows follow on the number of rows in the tasks before it."""
    # The checkpoint keeps every row in the task whose rows are counted.
    rows = products.orderBy("product_id").select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    tasks = rows.groupBy("_task").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    shifts = tasks.select("_task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(shifts, "_task").select(*products.columns, (F.col("_row") + F.col("shift")).alias("_product"))


def generate_order_events(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int = 0, start: dt.datetime | None = None,
    span_seconds: int = 86_400,
) -> DataFrame:
    """``n`` synthetic order events drawn uniformly and independently.

    Event times fall in ``[start, start + span_seconds)``. Product fields copy
    one catalogue row, with its list price as the unit price.
    """
    start = start or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    products = catalog.select("product_id", "product_name", "category", F.col("list_price").alias("unit_price"))
    n_products = products.count()
    if n_products == 0:
        raise ValueError("the product catalogue is empty")
    indexed = _numbered(products)
    reviews = F.array(*[F.struct(F.lit(r).cast("bigint").alias("r"), F.lit(t).alias("t")) for r, t in REVIEWS])
    rows = spark.range(n).select(
        "id",
        _uuid(seed).alias("event_id"),
        F.concat(F.lit("ORD-"), (F.lit(100000) + _pick(seed, "order", 900000)).cast("string")).alias("order_id"),
        F.concat(F.lit("CUST-"), (F.lit(1000) + _pick(seed, "customer", 9000)).cast("string")).alias("customer_id"),
        _pick(seed, "product", n_products).alias("_product"),
        (F.lit(1) + _pick(seed, "quantity", 4)).cast("bigint").alias("quantity"),
        F.element_at(reviews, _pick(seed, "review", len(REVIEWS)) + 1).alias("_review"),
        F.element_at(F.array(*map(F.lit, CITIES)), _pick(seed, "city", len(CITIES)) + 1).alias("customer_city"),
        F.element_at(F.array(*map(F.lit, PAYMENT_METHODS)), _pick(seed, "payment", 4) + 1).alias("payment_method"),
        F.timestamp_add(
            "MICROSECOND", _draw(seed, "time") % F.lit(span_seconds * 1_000_000), F.lit(start).cast("timestamp")
        ).alias("event_timestamp"),
    )
    joined = rows.join(indexed, "_product", "inner")
    total = F.round(
        F.col("unit_price").try_cast("decimal(24,9)") * F.col("quantity").cast("decimal(5,0)"), 2
    ).cast("double")
    return joined.select(
        "event_id", "order_id", "customer_id", "product_id", "product_name", "category", "unit_price",
        "quantity", total.alias("total_amount"), F.col("_review.r").alias("rating"),
        F.col("_review.t").alias("review_text"), "customer_city", "payment_method", "event_timestamp",
        F.lit(SOURCE).alias("ingestion_source"),
    ).select(*EVENT_COLUMNS)
