"""Review rules: rating before keywords, substring matches, independent rule sets."""

from __future__ import annotations

import pytest

from orderlake.operators.reviews import enrich_reviews

# (rating, text, sentiment, flag); the review texts are made up for the test.
CASES = [
    (4, "fine", "POSITIVE", "NORMAL"),
    (3, "fine", "NEUTRAL", "NORMAL"),
    (2, "fine", "NEGATIVE", "NORMAL"),
    (1, "not AMAZING", "POSITIVE", "NORMAL"),
    (5, "terrible", "POSITIVE", "NORMAL"),
    (3, "fantastic but damaged", "POSITIVE", "NORMAL"),
    (3, "undamaged", "NEGATIVE", "NORMAL"),
    (5, "no refund needed", "POSITIVE", "SUSPICIOUS"),
    (3, "Suspicious seller", "NEUTRAL", "SUSPICIOUS"),
    (1, "it stopped working", "NEGATIVE", "SUSPICIOUS"),
    (2, "it stopped working", "NEGATIVE", "NORMAL"),
    (None, None, "NEUTRAL", "NORMAL"),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(f"O{i}", "C", r, t) for i, (r, t, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, rating bigint, review_text string")
    return {r.order_id: r for r in enrich_reviews(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(scored, i):
    _, _, sentiment, flag = CASES[i]
    row = scored[f"O{i}"]
    assert (row.ai_sentiment, row.anomaly_flag) == (sentiment, flag)
    assert row.ai_confidence_score == {"POSITIVE": 0.95, "NEGATIVE": 0.92, "NEUTRAL": 0.80}[sentiment]
    assert row.model_version == "rules-v1"


def test_defaults_are_output(scored):
    row = scored[f"O{len(CASES) - 1}"]
    assert row.rating == 3 and row.review_text == ""
