"""Exact half-away-from-zero rounding of means against Python's Decimal."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.money import round_half_up_ratio, to_money


def _exact(total: Decimal, n: int, scale: int) -> Decimal:
    from fractions import Fraction

    """total / n rounded half away from zero to ``scale`` places, in rationals."""
    q = Fraction(total) / n * 10**scale
    sign = -1 if q < 0 else 1
    units = (abs(q) * 2 + 1) // 2
    return Decimal(sign * int(units)).scaleb(-scale)


def cases():
    rng = random.Random(7)
    out = [
        (Decimal("41"), 40), (Decimal("2011"), 2001), (Decimal("-41"), 40), (Decimal("1.005"), 1),
        (Decimal("0.000000001"), 3), (Decimal("-0.000000005"), 1), (Decimal("0"), 5), (Decimal("12.5"), 0),
    ]
    for _ in range(400):
        total = Decimal(rng.randint(-10**15, 10**15)).scaleb(-9)
        out.append((total, rng.randint(1, 10**6)))
    for _ in range(100):
        n = rng.randint(1, 1000)
        half = (Decimal(rng.randint(0, 10**6)) + Decimal("0.5")) / 100 * n  # exact half-cent means
        out.append((half, n))
    return out


def test_ratio_rounding_is_exact(spark):
    data = [(str(t), n) for t, n in cases()]
    df = spark.createDataFrame(data, "t string, n bigint").withColumn("t", F.col("t").cast("decimal(38,9)"))
    got = df.select(
        "t", "n", round_half_up_ratio(F.col("t"), F.col("n"), 2).alias("r2"),
        round_half_up_ratio(F.col("t"), F.col("n"), 9).alias("r9"),
    ).collect()
    for row in got:
        want2 = None if row.n == 0 else _exact(row.t, row.n, 2)
        want9 = None if row.n == 0 else _exact(row.t, row.n, 9)
        assert row.r2 == want2, (row.t, row.n, row.r2, want2)
        assert row.r9 == want9, (row.t, row.n, row.r9, want9)


def test_integer_sums_round_like_decimals(spark):
    df = spark.createDataFrame([(41, 40), (5, 2), (0, 0), (7, 3)], "s bigint, n bigint")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("s"), F.col("n"), 2, "double")).collect()]
    assert got == [1.03, 2.5, None, 2.33]


def test_to_money_handles_nan_and_rounds(spark):
    df = spark.createDataFrame([(float("nan"),), (19.95,), (None,), (float("inf"),), (2.6749999999999998,)], "x double")
    got = [r[0] for r in df.select(to_money(F.col("x"))).collect()]
    assert got == [None, Decimal("19.950000000"), None, None, Decimal("2.675000000")]
    assert df.select(to_money(F.col("x"))).schema[0].dataType == T.DecimalType(38, 9)
