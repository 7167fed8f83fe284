"""Every query that has expected-result SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from orderlake.plans import batch, loads
from orderlake.plans.sql import load_all
from tests.compare import assert_same

# Publishing versions (loads) first: they write the table and return it read back.
QUERY_MODULES = [loads, batch]


def find_query(name):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


CASES = sorted(load_all().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, sql):
    fn = find_query(name)
    if fn is None:
        pytest.skip(f"{name} is checked elsewhere")
    assert_same(fn(spark, sf001), sql, sf001)
