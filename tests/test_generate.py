"""The synthetic generator: size, domains and reproducibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.sources.generate import CITIES, PAYMENT_METHODS, REVIEWS, generate_order_events
from orderlake.sources.tables import read_catalog

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_generator(spark, sf0001):
    catalog = read_catalog(spark, sf0001)
    df = generate_order_events(spark, catalog, n=3000, seed=5, start=START)
    again = generate_order_events(spark, catalog, n=3000, seed=5, start=START)
    rows = df.collect()
    assert len(rows) == 3000 and len({r.event_id for r in rows}) == 3000
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    assert df.where(F.greatest(*[F.col(c).isNull() for c in df.columns])).count() == 0
    listed = {r.product_id: r.list_price for r in catalog.collect()}
    pairs = set(REVIEWS)
    for r in rows:
        assert 100000 <= int(r.order_id[4:]) <= 999999 and 1000 <= int(r.customer_id[5:]) <= 9999
        assert r.unit_price == listed[r.product_id] and 1 <= r.quantity <= 4
        assert r.total_amount == round(r.unit_price * r.quantity + 1e-9, 2)
        assert (r.rating, r.review_text) in pairs
        assert r.customer_city in CITIES and r.payment_method in PAYMENT_METHODS
        assert r.event_timestamp >= dt.datetime(2025, 1, 1)
    other = generate_order_events(spark, catalog, n=50, seed=6, start=START)
    assert {r.event_id for r in other.collect()}.isdisjoint({r.event_id for r in rows})


def test_layout_of_the_catalogue_does_not_matter(spark, sf0001):
    catalog = read_catalog(spark, sf0001)
    one = generate_order_events(spark, catalog, n=500, seed=9, start=START)
    other = generate_order_events(spark, catalog.repartition(5, "product_name"), n=500, seed=9, start=START)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
