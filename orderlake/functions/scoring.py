"""Keyword-and-rating review rules, as column expressions.

Two independent rule sets score a review: sentiment (with a confidence) and
transaction risk. Within each set the first matching rule wins. Keywords
are matched as substrings of the lower-cased text, so ``undamaged`` counts
as ``damaged``; the rating is consulted before the keywords.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule vocabulary of the review scorer (lower-case substrings).
POSITIVE_KEYWORDS = ("amazing", "exceeded", "fantastic")
NEGATIVE_KEYWORDS = ("terrible", "damaged", "disappointed")
RISK_KEYWORDS = ("suspicious", "refund")
ONE_STAR_RISK_PHRASE = "stopped working"

# Labels, confidences and reasons the rules emit.
POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
POSITIVE_CONFIDENCE, NEGATIVE_CONFIDENCE, NEUTRAL_CONFIDENCE = 0.95, 0.92, 0.80
SUSPICIOUS, NORMAL = "SUSPICIOUS", "NORMAL"
SUSPICIOUS_REASON = "High risk refund demand or transaction flag"
NORMAL_REASON = "Standard transaction pattern"

# Defaults for a missing review, and the version tag of this rule set.
DEFAULT_RATING = 3
DEFAULT_TEXT = ""
MODEL_VERSION = "rules-v1"


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    return reduce(or_, [text.contains(w) for w in words])


def default_rating(rating: Column) -> Column:
    return F.coalesce(rating, F.lit(DEFAULT_RATING).cast("bigint"))


def default_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(DEFAULT_TEXT))


def sentiment_columns(text: Column, rating: Column) -> tuple[Column, Column]:
    """(sentiment, confidence) for an already defaulted text and rating."""
    t = F.lower(text)
    positive = (rating >= 4) | _contains_any(t, POSITIVE_KEYWORDS)
    negative = (rating <= 2) | _contains_any(t, NEGATIVE_KEYWORDS)
    sentiment = F.when(positive, F.lit(POSITIVE)).when(negative, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))
    confidence = (
        F.when(positive, F.lit(POSITIVE_CONFIDENCE))
        .when(negative, F.lit(NEGATIVE_CONFIDENCE))
        .otherwise(F.lit(NEUTRAL_CONFIDENCE))
    )
    return sentiment, confidence


def suspicious_condition(text: Column, rating: Column) -> Column:
    """True when the risk rule fires, for an already defaulted text and rating."""
    t = F.lower(text)
    return _contains_any(t, RISK_KEYWORDS) | ((rating == 1) & t.contains(ONE_STAR_RISK_PHRASE))


def anomaly_columns(text: Column, rating: Column) -> tuple[Column, Column]:
    """(flag, reason) for an already defaulted text and rating."""
    hit = suspicious_condition(text, rating)
    flag = F.when(hit, F.lit(SUSPICIOUS)).otherwise(F.lit(NORMAL))
    reason = F.when(hit, F.lit(SUSPICIOUS_REASON)).otherwise(F.lit(NORMAL_REASON))
    return flag, reason
