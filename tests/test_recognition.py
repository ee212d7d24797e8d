"""Models on the recordings of the smallest tables: live labels against those of the finished tables,
and scores by models that haven't seen the wearer or the month."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from strider.ml import models, training
from strider.ml.training import load_model


def test_an_only_candidate_is_fitted_on_all_rows_beside_its_folds(spark, monkeypatch):
    rows = spark.createDataFrame([(k, "ab"[k % 2], [float(k % 2), float(k)], 1) for k in range(40)],
                                 "window_key long, activity string, features array<double>, user_id long")
    data = training.training_only(rows, "window_key", "activity", "features", ["x", "y"], "user_id",
                                  (F.col("window_key") / 2).cast("int") % 2)
    fits, calls = training._fits, []
    monkeypatch.setattr(training, "_fits", lambda *given: calls.append(given) or fits(*given))
    [result] = training.search(data, [replace(models.LOGISTIC, candidates=models.LOGISTIC.candidates[-1:])])
    assert result.error is None and len(calls) == 1 and set(result.models) == {0, 1, training.WHOLE}
    assert result.train_accuracy == 1.0
