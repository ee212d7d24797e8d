"""Uploaded files of differing shape, mutual information against a direct computation, and scores
whose class never occurs as a label."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from strider.operators import evaluation as E
from strider.operators.selection import mutual_information
from strider.plans import benchmark as B

from .conftest import data_dir


def test_mutual_information_equals_direct_computation(spark):
    long = B.benchmark_long(spark, data_dir("sf0.1")).where("feature_index <= 12").cache()
    got = {r.feature_index: r.mi for r in mutual_information(long).collect()}
    rows = long.toPandas()
    top = int(rows.groupby("feature_index").size().max()) + 1
    psi = np.r_[np.nan, np.cumsum(np.r_[-np.euler_gamma, 1 / np.arange(1, top)])]
    for feature, part in rows.groupby("feature_index"):
        part = part[part.groupby("label")["label"].transform("size") > 1]
        x, y = part["value"].to_numpy(), part["label"].to_numpy()
        gap, own = np.abs(x[:, None] - x), y[:, None] == y
        size = own.sum(axis=1)
        k = np.minimum(3, size - 1)
        r = np.sort(np.where(own, gap, np.inf), axis=1)[np.arange(len(x)), k]
        m = np.maximum((gap < r[:, None]).sum(axis=1), 1)
        want = max(0, psi[len(x)] + psi[k].mean() - psi[size].mean() - psi[m].mean())
        assert abs(got[feature] - want) <= max(0.01, 0.05 * want), feature


def test_scores_of_a_class_without_labels_stay_in_place(spark):
    rows = spark.createDataFrame([("a", "a", [0.7, 0.2, 0.1]), ("c", "c", [0.1, 0.3, 0.6])],
                                 "label string, prediction string, probability array<double>")
    auc = {r["class"]: r.auc for r in E.roc_auc(rows, [], ["a", "b", "c"]).collect()}
    assert auc["a"] == auc["c"] == 1.0 and auc["b"] is None
    with pytest.raises(PySparkException):
        E.roc_auc(rows, [], ["a", "c"]).collect()
