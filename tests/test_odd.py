"""Every query with expected-result SQL also agrees on the odd tables (nulls, repeats)."""

from __future__ import annotations

import os

import pytest

from orderlake.plans.sql import load_all
from tests.compare import assert_same
from tests.conftest import data_root
from tests.test_sql_agreement import find_query

CASES = sorted(load_all().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_expected_sql(spark, name, sql):
    odd = os.path.join(data_root(), "odd")
    fn = find_query(name)
    if fn is None:
        pytest.skip(f"{name} is checked elsewhere")
    assert_same(fn(spark, odd), sql, odd)
