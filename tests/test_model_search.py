"""Model search: prepared rows, every family's fits, failing families, and the model store."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from strider.ml import models as M
from strider.ml import training as TR


@pytest.fixture(scope="module")
def prepared(spark):
    # Made-up rows: three activities around different centres, one missing value, a constant column.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(120):
        c = i % 3
        values = [*(float(v) for v in rng.normal(3.0 * c, 0.5, 3)), 7.0]
        if i == 5:
            values[1] = None
        rows.append((i, ["Lying", "sitting", "walking"][c], values, i % 4))
    table = spark.createDataFrame(rows, "id long, activity string, f array<double>, user long")
    return TR.prepare(table, "id", "activity", "f", ["a", "b", "c", "d"], user="user")


def small(family, n=2):
    """The family with the first and last candidates of its grid."""
    return M.Family(family.name, [family.candidates[0], family.candidates[-1]][:n], family.fit,
                    family.probabilities)


def test_every_row_has_a_label_index_and_one_split_or_fold(prepared):
    assert prepared.labels == ["Lying", "sitting", "walking"]
    got = prepared.rows.toPandas()
    assert sorted(got["row_id"]) == list(range(120))
    assert (got["label"] == got["label_index"].map(dict(enumerate(prepared.labels)))).all()
    train = got["split"] == "train"
    assert set(got["fold"][train]) == {0, 1, 2, 3, 4} and got["fold"][~train].isna().all()


def test_all_families_learn_and_a_failing_one_keeps_its_row(spark, prepared):
    def broken(x, y, n_classes):
        raise ValueError("made to fail")
    failing = M.Family("failing", [M.Candidate("none", {})], broken, None)
    results = TR.search(prepared, [failing, *map(small, M.FAMILIES.values())])
    summary = {r.model: r for r in TR.selection_table(spark, results).collect()}
    assert "made to fail" in summary.pop("failing").error
    assert list(summary) == list(M.FAMILIES)
    assert all(r.test_accuracy >= 0.9 and r.error is None for r in summary.values())
    assert sum(r.is_selected for r in summary.values()) == 1
    assert TR.search_table(spark, results).where("is_best").count() == 4

    for r in results[1:]:
        table = TR.prediction_table(prepared, r).toPandas()
        assert sorted(table["window_key"]) == list(range(120))
        assert np.allclose([sum(p) for p in table["probability"]], 1.0, atol=1e-9)
        model = TR.fitted(prepared, r)
        path = tempfile.mkdtemp() + "/model"
        TR.save_model(spark, path, model)
        before, after = (TR.score(m, prepared.rows, ["row_id"]).orderBy("row_id").collect()
                         for m in (model, TR.load_model(spark, path)))
        assert before == after
        if model.importances:
            assert len(model.importances) == 4 and model.importances[3] == 0


def test_a_bounded_fit_knows_every_class_and_is_scored_on_all_held_out_rows(spark):
    # Made-up rows: two common activities side by side and a rare one far away.
    rng = np.random.default_rng(4)
    rows = [(i, "rare" if i % 60 == 0 else ["low", "high"][i % 2],
             [float(rng.normal(50.0 if i % 60 == 0 else 2.0 * (i % 2 == 1), 1.0))])
            for i in range(1200)]
    table = spark.createDataFrame(rows, "id long, activity string, f array<double>")
    data = TR.prepare(table, "id", "activity", "f", ["a"])
    [result] = TR.search(data, [small(M.LOGISTIC)], max_rows=60)
    found = TR.prediction_table(data, result).where("split = 'cv'").toPandas()
    right = found["label"] == found["prediction"]
    per_fold = right.groupby(found["fold"]).mean()
    assert np.isclose(result.best[1], per_fold.mean(), atol=1e-12)
    assert np.isclose(result.best[2], per_fold.std(ddof=0), atol=1e-12)
    assert right[found["label"] == "rare"].all()
    drawn = TR._drawn(data, 60).toPandas()
    assert len(drawn.groupby(["label_index", "fold"])) == 15 and len(drawn) <= 60 + 15


def test_part_of_a_forest_is_the_smaller_forest():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(80, 5)), rng.integers(0, 3, 80)
    large = M.train(M.FOREST, x, y, 3, {"trees": 20})
    few = M.train(M.FOREST, x, y, 3, {"trees": 5})
    assert np.array_equal(M.probabilities(M.FOREST, large | {"trees": np.array(5)}, x),
                          M.probabilities(M.FOREST, few, x))


def test_classes_missing_from_the_rows_keep_their_place():
    x, y = np.arange(12.0).reshape(6, 2), np.array([0, 0, 0, 2, 2, 2])
    for family in M.FAMILIES.values():
        model = M.train(family, x, y, 4, family.candidates[0].settings)
        assert M.probabilities(family, model, x).shape == (6, 4)


def _walked(model, part, x):
    """Class sums of a forest, tree by tree and row by row."""
    total = np.zeros((len(x), model["value"].shape[1]))
    for root in model["roots"][:part.get("trees")]:
        for i, row in enumerate(x):
            node = root
            for _ in range(part.get("depth", int(model["depth"]))):
                node = model["left"][node] + (row[model["feature"][node]] > model["cut"][node])
            total[i] += model["value"][node]
    return total


def test_candidates_of_one_fit_share_one_walk_down_its_trees(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4))
    y = (x[:, 0] > 0).astype(int) + (x[:, 1] * x[:, 2] > 0)
    model = M.fit_forest(x, y, 3, trees=12) | {"mean": np.zeros(4), "spread": np.ones(4)}
    parts = [{"trees": t} | ({"depth": d} if d else {}) for t in (5, 12, 20) for d in (1, 3, None)]
    walks, leaves = [], M._leaves
    monkeypatch.setattr(M, "_leaves", lambda *a: walks.append(1) or leaves(*a))
    found = M.part_probabilities(M.FOREST, model, parts, x[:37])
    assert len(walks) == 12
    for part, p in zip(parts, found):
        expected = _walked(model, part, x[:37]) + 1e-12
        assert np.array_equal(p, expected / expected.sum(axis=1, keepdims=True))
