"""Mutual information against a brute-force estimator, stratified split and folds,
t-test and signed-rank values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strider.operators.selection import mutual_information, stratified_folds, stratified_split
from strider.operators.significance import (paired_differences, paired_t_test,
                                            student_t_two_sided_p, wilcoxon_test)


def digamma(x):
    r = 0.0
    while x < 6:
        r -= 1 / x
        x += 1
    return r + math.log(x) - 1 / (2 * x) - 1 / (12 * x * x) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6)


def brute_mi(x, y, k_max=3):
    x, y = np.asarray(x, float), np.asarray(y)
    keep = np.array([np.sum(y == c) > 1 for c in y])
    x, y = x[keep], y[keep]
    n = len(x)
    ks, ms, ncs = [], [], []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        nc = len(same)
        k = min(k_max, nc - 1)
        r = np.sort(same)[k]
        ms.append(np.sum(np.abs(x - x[i]) < r))
        ks.append(k)
        ncs.append(nc)
    return max(0.0, digamma(n) + np.mean([digamma(k) for k in ks])
               - np.mean([digamma(c) for c in ncs]) - np.mean([digamma(m) for m in ms]))


def test_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, size=120)
    informative = labels + rng.normal(scale=0.5, size=120)
    noise = rng.normal(size=120)
    rows = []
    for i in range(120):
        rows.append((i, 1, "f1", float(informative[i]), str(labels[i])))
        rows.append((i, 2, "f2", float(noise[i]), str(labels[i])))
    # Made-up odd row: a class with a single member is dropped.
    rows.append((999, 1, "f1", 0.0, "lonely"))
    rows.append((999, 2, "f2", 0.0, "lonely"))
    long = spark.createDataFrame(rows, "row_id long, feature_index int, column_name string, "
                                       "value double, label string")
    got = {r.feature_index: r.mi for r in mutual_information(long).collect()}
    assert got[1] == pytest.approx(brute_mi(informative, labels.astype(str)), abs=0.01, rel=0.05)
    assert got[2] == pytest.approx(brute_mi(noise, labels.astype(str)), abs=0.01, rel=0.05)
    assert got[1] > got[2]


def test_stratified_split_and_folds(spark):
    rows = [(i, ["a", "b", "c"][i % 3] if i < 90 else "d") for i in range(97)]
    df = spark.createDataFrame(rows, "id long, label string")
    split = stratified_split(df, "label", "id", 0.2, 42)
    counts = {r.label: r.n for r in split.filter("split = 'test'").groupBy("label")
              .agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == math.ceil(0.2 * 97)
    for label, n_c in [("a", 30), ("b", 30), ("c", 30), ("d", 7)]:
        assert counts.get(label, 0) in (math.floor(0.2 * n_c), math.ceil(0.2 * n_c))
    again = stratified_split(df.repartition(5), "label", "id", 0.2, 42)
    assert split.exceptAll(again).count() == 0
    folds = stratified_folds(split.filter("split = 'train'"), "label", "id", 5, 42)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)


def test_t_and_signed_rank_on_worked_values(spark):
    rows = [("a", f, 0.5 + d / 100) for f, d in enumerate([1, 2, 3, 4, 5])]
    rows += [("b", f, 0.5) for f in range(5)]
    d = paired_differences(spark.createDataFrame(rows, "model string, fold int, accuracy double"))
    t = paired_t_test(d).first()
    assert t.t == pytest.approx(4.242641, abs=1e-6) and t.p_value == pytest.approx(0.013236, abs=1e-6)
    w = wilcoxon_test(d).first()
    assert w.statistic == 0 and w.p_value == pytest.approx(0.0625)


def test_student_t_against_numeric_integration(spark):
    df = spark.createDataFrame([(t, n) for t in [0.3, 1.7, 3.1] for n in [1, 2, 5, 8]],
                               "t double, n int")
    for r in df.select("t", "n", student_t_two_sided_p(F.col("t"), F.col("n")).alias("p")).collect():
        c = math.gamma((r.n + 1) / 2) / (math.sqrt(r.n * math.pi) * math.gamma(r.n / 2))
        xs = np.linspace(0, r.t, 20001)
        dens = c * (1 + xs ** 2 / r.n) ** (-(r.n + 1) / 2)
        assert r.p == pytest.approx(1 - 2 * np.trapezoid(dens, xs), abs=1e-6)


def test_equal_differences_count_as_equal(spark):
    scores = [(m, f, s) for m, row in {"a": [0.9, 0.8, 0.7], "b": [0.8, 0.7, 0.6]}.items() for f, s in enumerate(row)]
    diffs = paired_differences(spark.createDataFrame(scores, "model string, fold int, accuracy double"))
    t, w = paired_t_test(diffs).first(), wilcoxon_test(diffs).first()
    assert (t.t, t.p_value, t.significant) == (None, None, False)
    assert (w.n_nonzero, w.statistic) == (3, 0.0) and 0.05 < w.p_value < 0.25
