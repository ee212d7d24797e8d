"""Each job with reference SQL returns what that SQL returns, on the small tables."""

from __future__ import annotations

import pytest

from strider.plans import benchmark, oracle, predictions, samples, windows
from tests.compare import assert_same
from tests.conftest import data_dir, duck

MODULES = [samples, windows, predictions, benchmark]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", oracle.available())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    expected = duck(tables).execute(oracle.reference_sql(name)).df()
    actual = job(name)(spark, tables).toPandas()
    assert_same(actual, expected)
