"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from orderlake.sources.tables import INPUT_TABLES, table_path


def canon(value) -> str:
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return f"{value:.9g}"
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return str(value)


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in rows)


def _split(row):
    """Exact part (all but doubles) and the doubles of a row."""
    exact = tuple("~" if isinstance(v, float) else canon(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
            return False
    return True


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    result = con.sql(sql)
    return result.columns, result.fetchall()


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    columns, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    assert_rows_equal(spark_df.collect(), expected)


def assert_rows_equal(got_rows, want_rows) -> None:
    """Multiset equality; doubles compare with a relative tolerance of 1e-9."""
    got, want = {}, {}
    for rows, bucket in ((got_rows, got), (want_rows, want)):
        for row in rows:
            exact, floats = _split(tuple(row))
            bucket.setdefault(exact, []).append(floats)
    missing = [k for k in want if len(want[k]) != len(got.get(k, []))]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, (
        f"{len(missing)} row keys differ in count, {len(extra)} unexpected;"
        f" e.g. missing {missing[:2]} extra {extra[:2]}"
    )
    for key, floats in want.items():
        a, b = sorted(floats), sorted(got[key])
        assert all(_close(x, y) for x, y in zip(a, b)), (key, a[:3], b[:3])
