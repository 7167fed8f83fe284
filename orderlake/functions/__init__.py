"""Column expressions shared by the operators; all are JVM-side built-ins."""

from orderlake.functions.money import round_half_up_ratio, to_money
from orderlake.functions.scoring import anomaly_columns, sentiment_columns
from orderlake.functions.text import WHITESPACE, is_blank, trim_ws, trim_upper

__all__ = [
    "WHITESPACE", "anomaly_columns", "is_blank", "round_half_up_ratio", "sentiment_columns",
    "to_money", "trim_upper", "trim_ws",
]
