"""Encoded messages and the JSONL export decode back to the same values."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from orderlake.plans import batch, loads
from orderlake.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_encoded_messages_decode_to_the_row(spark, sf0001):
    bronze = batch._bronze(spark, sf0001)
    encoded = loads.encode_order_messages(spark, sf0001)
    decoded = encoded.select(
        "key", F.from_json(F.decode("value", "UTF-8"), EVENT_SCHEMA, {"allowNonNumericNumbers": "true"}).alias("e")
    ).select("key", "e.*")
    got = sorted((tuple(r) for r in decoded.collect()), key=repr)
    want = sorted((tuple([r.order_id, *r]) for r in bronze.select(*EVENT_COLUMNS).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    # NaN travels as the JSON string "NaN"; event time keeps microseconds and offset.
    sample = json.loads(encoded.first().value.decode("utf-8"))
    assert set(sample) == set(EVENT_COLUMNS)


def test_export_reads_back_losslessly(spark, sf0001):
    lines = loads.export_scored_reviews(spark, sf0001)
    scored = batch.enrich_reviews_view(spark, sf0001)
    parsed = {r.order_id: json.loads(r.line) for r in lines.collect()}
    rows = scored.collect()
    assert len(parsed) == len(rows)
    for row in rows:
        assert parsed[row.order_id] == row.asDict()


def test_jsonl_keeps_microseconds_and_nulls(spark, sf0001):
    from orderlake.schemas import BRONZE_SCHEMA
    from orderlake.session import fresh_dir
    from orderlake.sources.sinks import write_jsonl

    bronze = batch._bronze(spark, sf0001)
    path = fresh_dir(spark, "test-jsonl")
    write_jsonl(bronze, path)
    back = spark.read.schema(BRONZE_SCHEMA).option("allowNonNumericNumbers", "true").json(path)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    want = sorted((tuple(r) for r in bronze.collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


def test_jsonl_is_written_compressed(spark):
    from orderlake.session import fresh_dir
    from orderlake.sources.sinks import write_jsonl

    path = fresh_dir(spark, "test-jsonl-size")
    rows = spark.range(2000).select("id", F.lit("a text that many rows repeat").alias("review_text"))
    write_jsonl(rows, path)
    plain = rows.select(F.sum(F.length(F.to_json(F.struct("*"))) + 1)).first()[0]
    files = spark.read.format("binaryFile").load(path)
    assert files.agg(F.sum("length")).first()[0] < plain / 5
    assert spark.read.json(path).select(*rows.columns).exceptAll(rows).isEmpty()
