"""Both forms of the correlation matrix (one wide aggregate, pair-long rows) equal pandas'
pairwise-complete Pearson correlation, with missing values and a constant column."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from strider.operators import profile as P


def table():
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a = None if rnd.random() < 0.1 else rnd.gauss(0, 1)
        b = None if a is None or rnd.random() < 0.1 else 0.7 * a + rnd.gauss(0, 0.5)
        c = None if rnd.random() < 0.2 else rnd.uniform(-3, 3)
        rows.append((a, b, c, 4.0, float(i % 7)))
    return rows


@pytest.mark.parametrize("wide_limit", [0, 1000])
def test_correlation_forms_match_pandas(spark, monkeypatch, wide_limit):
    monkeypatch.setattr(P, "WIDE_CORRELATION_PAIRS", wide_limit)
    cols = ["a", "b", "c", "k", "m"]
    rows = table()
    got = P.correlation_matrix(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
                               .repartition(5), cols).toPandas()
    assert len(got) == len(cols) ** 2
    want = pd.DataFrame(rows, columns=cols).astype(float).corr()
    for r in got.itertuples(index=False):
        w = want.loc[r.a, r.b]
        if r.a == "k" or r.b == "k":
            assert r.r is None or math.isnan(r.r)
        elif r.a == r.b:
            assert r.r == 1.0
        else:
            assert math.isclose(r.r, w, rel_tol=1e-9, abs_tol=1e-12)
