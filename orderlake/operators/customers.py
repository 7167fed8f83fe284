"""Customer reports: gaps between orders and weekly retention.

Orders are first counted per customer and day (or week), so a customer holding
a large share of all orders reaches the windows as one row per day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_order_gaps(facts: DataFrame) -> DataFrame:
    """Per customer and gap in days between consecutive orders: how often it occurs, and the share of gaps no longer.

    Orders of one day follow each other with a gap of 0; customers with a single order have no rows.
    """
    days = facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("since", F.date_diff("order_date", before).cast("bigint")).select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.lit(0).cast("bigint").alias("gap_days"), (F.col("n") - 1).alias("gaps")),
            F.struct(F.col("since").alias("gap_days"), F.lit(1).cast("bigint").alias("gaps")),
        )),
    )
    counted = gaps.where("gap_days is not null and gaps > 0").groupBy("customer_id", "gap_days").agg(F.sum("gaps").alias("n_gaps"))
    own = Window.partitionBy("customer_id")
    up_to = F.sum("n_gaps").over(own.orderBy("gap_days"))
    return counted.withColumn("share_up_to", up_to / F.sum("n_gaps").over(own))


def customer_retention_cohorts(facts: DataFrame) -> DataFrame:
    """Per week of first order and weeks since: the cohort's size, its customers who ordered then, and their share.

    Weeks start on Monday; weeks without an order of the cohort have no row.
    """
    weeks = facts.where(F.col("customer_id").isNotNull()).select("customer_id", F.trunc("order_date", "week").alias("week")).distinct()
    dated = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    since = F.expr("cast(date_diff(week, cohort_week) div 7 as bigint)").alias("weeks_since")
    active = dated.groupBy("cohort_week", since).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention"))
