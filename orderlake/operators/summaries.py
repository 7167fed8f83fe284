"""Small stored summaries that answer questions over any dates without rereading the orders.

Each summary is a sketch of fixed size per date and group. Tasks sketch their own
rows before anything is shuffled, so a busy customer or date costs no more than
others, and what is stored grows with the calendar, not with the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A customer sketch keeps up to 2^14 hashes: exact up to there, then within about 0.8% (one standard error).
CUSTOMER_SKETCH_BITS = 14
#: Size of a value sketch: ranks within about 0.2%.
VALUE_SKETCH_SIZE = 4000
#: Two distributions are compared by this many quantiles of each.
COMPARED_QUANTILES = 400

MEASURES = ("unit_price", "quantity", "delay_seconds")


def daily_customers(facts: DataFrame) -> DataFrame:
    """One row per order date and category with a sketch of its distinct customers."""
    # An empty ID is a customer like any other, but sketches skip empty texts.
    customer = F.concat(F.lit("#"), F.col("customer_id"))
    return facts.groupBy("order_date", "category").agg(F.theta_sketch_agg(customer, CUSTOMER_SKETCH_BITS).alias("customers"))


def customer_turnover(daily: DataFrame, days: int = 7) -> DataFrame:
    """Active, new, kept and lost customers of each category in the ``days`` dates up to each date.

    ``daily`` is what `daily_customers` returned. New, kept and lost compare with
    the ``days`` dates before those. Dates without orders count as such.
    """
    by_date = Window.partitionBy("category").orderBy(F.unix_date("order_date"))

    def customers(first: int, last: int) -> Column:
        return F.theta_union_agg("customers", CUSTOMER_SKETCH_BITS).over(by_date.rangeBetween(first, last))

    periods = daily.select(
        F.col("order_date").alias("period_end"), "category",
        customers(1 - days, 0).alias("now"), customers(1 - 2 * days, -days).alias("before"),
    )
    return periods.select(
        "period_end", "category",
        F.theta_sketch_estimate("now").alias("active_customers"),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).alias("new_customers"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("kept_customers"),
        F.theta_sketch_estimate(F.theta_difference("before", "now")).alias("lost_customers"),
    )


def load_profiles(bronze: DataFrame) -> DataFrame:
    """One row per load date and measure: the number of its values and a sketch of their distribution.

    Nulls and NaN are no values. The delay is the time from event to load.
    """
    delay = (F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")) / 1e6
    values = bronze.select(
        F.to_date("ingestion_timestamp").alias("load_date"), F.col("unit_price").cast("double").alias("unit_price"),
        F.col("quantity").cast("double").alias("quantity"), delay.alias("delay_seconds"),
    ).unpivot("load_date", list(MEASURES), "measure", "value")
    return values.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("load_date", "measure").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", VALUE_SKETCH_SIZE).alias("distribution")
    )


def load_value_drift(profiles: DataFrame) -> DataFrame:
    """How far each load date's values lie from those of the load date before, from 0 (alike) to 1 (apart).

    ``profiles`` is what `load_profiles` returned. The distance is the greatest
    difference between the two dates' shares of values up to any number. A date's
    share up to a number is told by how many of its quantiles lie there, so
    walking up the quantiles of both dates finds it to within one step.
    """
    n, date = COMPARED_QUANTILES, ["load_date", "measure", "n_values"]
    quantiles = F.kll_sketch_get_quantile_double("distribution", F.array(*[F.lit(i / n) for i in range(1, n + 1)]))
    before = F.lag("quantiles").over(Window.partitionBy("measure").orderBy("load_date"))
    pairs = profiles.select(*date, quantiles.alias("quantiles")).select("*", before.alias("before"))
    both = F.concat(
        F.transform("quantiles", lambda v: F.struct(v.alias("value"), F.lit(1).alias("step"))),
        F.transform("before", lambda v: F.struct(v.alias("value"), F.lit(-1).alias("step"))),
    )
    steps = pairs.select(*date, F.explode_outer(both).alias("at")).groupBy(*date, "at.value").agg(F.sum("at.step").alias("step"))
    lead = F.sum("step").over(Window.partitionBy(*date).orderBy("value"))
    return steps.select(*date, F.abs(lead).alias("lead")).groupBy(*date).agg((F.max("lead") / n).alias("drift"))
