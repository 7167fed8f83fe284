"""Money types and exact rounding.

Amounts arrive as doubles and are kept as ``decimal(38,9)`` from silver on.
Means are rounded half away from zero from the *exact* quotient: rounding an
already-rounded ``avg`` can move a value that lies just below a half-cent
boundary, so the rounding is done with integer-exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import MONEY


def to_money(col: Column) -> Column:
    """Double to ``decimal(38,9)``, rounded half up; NaN, infinities and overflow become null."""
    return col.try_cast(MONEY)


def round_half_up_ratio(total: Column, count: Column, scale: int, out: T.DataType = MONEY) -> Column:
    """``round(total / count, scale)``, halves away from zero, exactly.

    ``total`` is a sum (decimal with at most 9 places, or an integer) and
    ``count`` a non-negative integer. Null when ``count`` is 0 or ``total``
    is null. All arithmetic stays in decimals whose precision never exceeds
    38 digits, so Spark never has to drop scale:
    ``floor((2 * |total| * 10^scale + count) / (2 * count))`` is the rounded
    value in units of ``10^-scale``; the quotient is taken at 9 places and
    corrected by one when that approximation overshoots.
    """
    mult = 2 * 10**scale
    digits = len(str(mult))
    magnitude = F.abs(total).cast(T.DecimalType(36 - digits, 9))
    n = count.cast(T.DecimalType(19, 0))
    numerator = magnitude * F.lit(mult).cast(T.DecimalType(digits, 0)) + n
    denominator = n * F.lit(2).cast(T.DecimalType(1, 0))
    approx = F.floor(numerator / denominator)
    units = F.when(approx * denominator > numerator, approx - F.lit(1)).otherwise(approx)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(max(scale, 1), scale))
    value = units.cast(T.DecimalType(37 - max(scale, 1), 0)) * step
    signed = F.when(total < 0, -value).otherwise(value)
    return F.when((count > 0) & total.isNotNull(), signed.cast(out))
