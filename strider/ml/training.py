"""Search over classifier families: cross-validated grids, refitting, selection, scoring and the
model store.

Every fit of the search is one Spark task, so all candidates and folds of all families run side by
side. A fit reads about ``MAX_FIT_ROWS`` labelled rows at most, drawn evenly from every class and
fold and broadcast once. Scoring, that of held-out folds included, runs over all rows.
"""

from __future__ import annotations

import json
import statistics
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strider.ml import models as M
from strider.operators.ordering import index_within
from strider.operators.selection import stratified_folds, stratified_split
from strider.session import discard, materialize
from strider.sources.stores import StoreError

ROW_ID = "row_id"
MAX_FIT_ROWS = 2000  # bounds the memory and time of one fit; raise it for more exact models
BLOCK_ROWS = 10_000  # held-out rows that one task scores with all models of their fold
WHOLE = -1  # in place of a fold: the model fitted on all folds
FIT_ERRORS = (ValueError, ArithmeticError, np.linalg.LinAlgError)


@dataclass
class TrainingData:
    """Prepared rows: ``row_id``, ``features`` (array), ``label``, ``label_index``, ``split``
    ('train' or 'test'), ``fold`` (train rows only) and ``user_id``."""
    rows: DataFrame
    labels: list[str]
    feature_names: list[str]


@dataclass
class FittedModel:
    family: str
    params: str
    labels: list[str]
    feature_names: list[str]
    importances: list[float] | None
    summary: dict
    arrays: M.Model


@dataclass
class Result:
    """One family's search. ``candidates`` holds (params, mean and spread of fold accuracy);
    ``models`` the best one's model for each held-out fold, and under ``WHOLE`` that of all."""
    family: M.Family
    candidates: list[tuple[str, float, float]]
    best: tuple[str, float, float] | None = None
    models: dict[int, M.Model] | None = None
    train_accuracy: float | None = None
    test_accuracy: float | None = None
    error: str | None = None


def prepare(table: DataFrame, row_id: str, label: str, features: str, feature_names: list[str],
            user: str | None = None, test_share: float = 0.2, n_folds: int = 5,
            seed: int = M.SEED, split: DataFrame | None = None,
            folds: DataFrame | None = None) -> TrainingData:
    """Label-index, split and fold a feature table with an array column of features.

    ``split`` and ``folds`` may give explicit ``(row_id, split)`` and ``(row_id, fold)``
    assignments instead of the seeded stratified ones.
    """
    base = table.select(F.col(row_id).alias(ROW_ID), F.col(label).alias("label"),
                        F.col(features).alias("features"),
                        (F.col(user) if user else F.lit(None)).cast("long").alias("user_id"))
    labels = sorted(r.label for r in base.select("label").distinct().collect())
    if split is None:
        split = stratified_split(base, "label", ROW_ID, test_share, seed).select(ROW_ID, "split")
    if folds is None:
        folds = stratified_folds(base.join(split, ROW_ID).filter(F.col("split") == "train"),
                                 "label", ROW_ID, n_folds, seed).select(ROW_ID, "fold")
    rows = _indexed(base.join(split, ROW_ID).join(folds, ROW_ID, "left"), labels)
    return TrainingData(materialize(rows, "training-rows"), labels, feature_names)


def _indexed(rows: DataFrame, labels: list[str]) -> DataFrame:
    index = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    return rows.select(ROW_ID, "label", index.cast("int").alias("label_index"), "features", "split",
                       F.col("fold").cast("int").alias("fold"), "user_id")


def training_only(table: DataFrame, row_id: str, label: str, features: str, feature_names: list[str],
                  user: str, fold: Column) -> TrainingData:
    """All rows of a stored feature table as training rows, ``fold`` being a column of theirs. They are
    read where they are: nothing is joined or written again."""
    rows = table.select(F.col(row_id).alias(ROW_ID), F.col(label).alias("label"),
                        F.col(features).alias("features"), F.lit("train").alias("split"), fold.alias("fold"),
                        F.col(user).cast("long").alias("user_id"))
    labels = sorted(r.label for r in rows.select("label").distinct().collect())
    return TrainingData(_indexed(rows, labels), labels, feature_names)


def _drawn(data: TrainingData, max_rows: int) -> DataFrame:
    """The rows to fit on: all training rows, or about ``max_rows`` of them with the same share of
    every class and fold, and at least one row of each."""
    rows = data.rows.where("split = 'train'")
    total, groups = rows.count(), ["label_index", "fold"]
    if total > max_rows:
        quota = F.greatest(F.lit(1), F.floor(F.count("*") * max_rows / total)).alias("quota")
        ranked = index_within(rows.select(ROW_ID, *groups, F.xxhash64(ROW_ID).alias("h")), groups,
                              [F.col("h").asc(), F.col(ROW_ID).asc()], "rank")
        kept = ranked.join(F.broadcast(rows.groupBy(*groups).agg(quota)), groups).where("rank < quota")
        rows = rows.join(F.broadcast(kept.select(ROW_ID)), ROW_ID)
    return rows.orderBy(F.xxhash64(ROW_ID), ROW_ID).select("features", "label_index", "fold")


def _sent(data: TrainingData, max_rows: int) -> Broadcast:
    drawn = _drawn(data, max_rows).toPandas()
    return data.rows.sparkSession.sparkContext.broadcast((
        np.array(drawn["features"].tolist(), dtype=float), drawn["label_index"].to_numpy(int),
        drawn["fold"].to_numpy(int)))


def _matrix(features: pa.Array) -> np.ndarray:
    """An array column's rows as a matrix; a missing value is NaN."""
    sizes = np.unique(features.value_lengths().to_numpy(zero_copy_only=False))
    if features.null_count or len(sizes) > 1:
        raise ValueError("rows differ in their number of features")
    return features.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(features), -1)


def _fits(spark: SparkSession, jobs: list[tuple], rows: Broadcast, n_classes: int) -> DataFrame:
    """The model, or the error, of every job ``(family, settings, held fold)``, each fitted in its
    own task on the rows outside that fold. ``id`` is the job's place in the list."""
    def run(batches):
        x, y, fold = rows.value
        for batch in batches:
            for i in batch["id"]:
                family, settings, held = jobs[i]
                model = error = None
                try:
                    model = M.to_bytes(M.train(family, x[fold != held], y[fold != held], n_classes,
                                               settings))
                except FIT_ERRORS as e:
                    error = f"{type(e).__name__}: {e}"
                yield pd.DataFrame([(i, held, model, error)], dtype=object)

    return spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(
        run, "id long, held int, model binary, error string")


def _fold_scores(data: TrainingData, jobs: list[tuple], models: DataFrame,
                 folds: list[int]) -> list[Row]:
    """Each candidate's accuracy on all training rows of each fold, by the model that hasn't seen
    the fold, in one pass over the rows. The models' size depends on the grids, not on the data."""
    spark = data.rows.sparkSession
    by_fold = {held: spark.sparkContext.broadcast(
        [(r.id, bytes(r.model)) for r in models.where(F.col("held") == held).collect()])
        for held in folds}

    columns = pa.schema({"family": pa.string(), "params": pa.string(), "fold": pa.int32(),
                         "right": pa.int64(), "n": pa.int64(), "error": pa.string()})

    def score(batches):
        for batch in batches:
            fold = batch.column("fold").to_numpy(zero_copy_only=False)
            for held in np.unique(fold).tolist():
                rows = batch.filter(pa.array(fold == held))
                x, y = _matrix(rows.column("features")), rows.column("label_index").to_numpy(zero_copy_only=False)
                found = []
                for i, model in by_fold[held].value:
                    family, settings, _ = jobs[i]
                    alike = [c for c in family.candidates if c.settings == settings]
                    right, error = [None] * len(alike), None
                    try:
                        right = [int((p.argmax(axis=1) == y).sum()) for p in M.part_probabilities(
                            family, M.from_bytes(model), [_part(c) for c in alike], x)]
                    except FIT_ERRORS as e:
                        error = f"{type(e).__name__}: {e}"
                    found += [(family.name, c.params, held, n, len(y), error) for c, n in zip(alike, right)]
                yield pa.RecordBatch.from_pylist([dict(zip(columns.names, one)) for one in found], columns)

    rows = data.rows.where("split = 'train'")
    blocks = len(folds) * -(-rows.count() // (len(folds) * BLOCK_ROWS))
    scored = (rows.repartitionByRange(blocks, "fold", F.xxhash64(ROW_ID))
              .select("features", "label_index", "fold")
              .mapInArrow(score, "family string, params string, fold int, right long, n long, "
                                  "error string"))
    return (scored.groupBy("family", "params", "fold")
            .agg((F.sum("right") / F.sum("n")).alias("accuracy"), F.min("error").alias("error"))
            .orderBy("family", "params", "fold").collect())


def search(data: TrainingData, families: list[M.Family],
           max_rows: int = MAX_FIT_ROWS) -> list[Result]:
    """Search each family's grid by accuracy on held-out folds, and refit the best candidate (the
    first one on ties). A family that fails keeps its place, with the error."""
    spark, n_classes = data.rows.sparkSession, len(data.labels)
    folds = [r.fold for r in data.rows.where("split = 'train'").select("fold").distinct()
             .orderBy("fold").collect()]
    rows = _sent(data, max_rows)
    fits = {(f.name, json.dumps(c.settings)): (f, c.settings)
            for f in families for c in f.candidates}
    jobs = [(*fit, held) for fit in fits.values() for held in folds]
    # A single candidate is the best one anyway: its final model is fitted beside those of the folds.
    jobs += [(f, f.candidates[0].settings, WHOLE) for f in families if len(f.candidates) == 1]
    results = {f.name: Result(f, []) for f in families}

    def note(name: str, error: str | None) -> None:
        results[name].error = results[name].error or error

    models = materialize(_fits(spark, jobs, rows, n_classes), "fold-models")
    failed = models.where("error is not null").select("id", "held", "error").orderBy("id").collect()
    for r in failed:
        if r.held != WHOLE:
            note(jobs[r.id][0].name, r.error)
    usable = [i for i, job in enumerate(jobs) if results[job[0].name].error is None]
    scores: dict[tuple, list[float]] = {}
    for r in _fold_scores(data, jobs, models.where(F.col("id").isin(usable)), folds):
        scores.setdefault((r.family, r.params), []).append(r.accuracy)
        note(r.family, r.error)

    chosen = []
    for r in results.values():
        if r.error is None:
            for c in r.family.candidates:
                found = scores[r.family.name, c.params]
                r.candidates.append((c.params, statistics.fmean(found), statistics.pstdev(found)))
            r.best = max(r.candidates, key=lambda c: c[1])
            best = next(c for c in r.family.candidates if c.params == r.best[0])
            ids = [i for i, (f, settings, _) in enumerate(jobs)
                   if f is r.family and settings == best.settings]
            r.models = {m.held: M.from_bytes(m.model) | _part(best)
                        for m in models.where(F.col("id").isin(ids) & F.col("error").isNull()).collect()}
            chosen.append((r, best))
    discard(models)
    for r in failed:
        note(jobs[r.id][0].name, r.error)
    later = [(r, best) for r, best in chosen if len(r.family.candidates) > 1]
    whole = [(r.family, best.settings, WHOLE) for r, best in later]
    for m in _fits(spark, whole, rows, n_classes).collect() if whole else []:
        r, best = later[m.id]
        r.error = m.error
        if m.error is None:
            r.models[WHOLE] = M.from_bytes(m.model) | _part(best)
    _measure(data, [r for r, _ in chosen if r.error is None])
    return list(results.values())


def fit_whole(data: TrainingData, family: M.Family, max_rows: int = MAX_FIT_ROWS) -> FittedModel:
    """The family's only candidate fitted on all training rows, without a search."""
    [best] = family.candidates
    [found] = _fits(data.rows.sparkSession, [(family, best.settings, WHOLE)], _sent(data, max_rows),
                    len(data.labels)).collect()
    if found.error:
        raise ValueError(found.error)
    model = M.from_bytes(found.model) | _part(best)
    shares = M.importances(model)
    return FittedModel(family.name, best.params, data.labels, data.feature_names,
                       None if shares is None else shares.tolist(), {}, model)


def _part(candidate: M.Candidate) -> M.Model:
    return {k: np.array(v) for k, v in candidate.part.items()}


def _measure(data: TrainingData, results: list[Result]) -> None:
    """Accuracy of every refitted model on all training and all test rows, in one pass."""
    if not results:
        return
    rows = data.rows
    for i, r in enumerate(results):
        rows = rows.withColumn(f"p{i}", _probability(r.family, {WHOLE: r.models[WHOLE]}))
    right = [F.avg((_first_largest(f"p{i}") == F.col("label_index") + 1).cast("double"))
             .alias(f"a{i}") for i in range(len(results))]
    found = {r.split: r for r in rows.groupBy("split").agg(*right).collect()}
    for i, r in enumerate(results):
        r.train_accuracy = found["train"][f"a{i}"] if "train" in found else None
        r.test_accuracy = found["test"][f"a{i}"] if "test" in found else None


def _probability(family: M.Family, models: dict[int, M.Model], fold: Column | None = None) -> Column:
    """Class probabilities of the ``features`` column, by the model of the row's fold."""
    @F.arrow_udf("array<double>")
    def score(features: pa.Array, folds: pa.Array) -> pa.Array:
        x, fold, out = _matrix(features), folds.to_numpy(zero_copy_only=False), None
        known = np.isin(fold, list(models))
        for key, model in models.items():
            places = np.flatnonzero(fold == key)
            if len(places):
                found = M.probabilities(family, model, x[places])
                out = np.zeros((len(x), found.shape[1])) if out is None else out
                out[places] = found
        if out is None:
            return pa.nulls(len(x), pa.list_(pa.float64()))
        starts = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(out.ravel()), mask=pa.array(~known))
    return score("features", F.lit(WHOLE) if fold is None else F.coalesce(fold, F.lit(WHOLE)))


def _first_largest(probability: str) -> Column:
    return F.array_position(probability, F.array_max(probability))


def _labelled(rows: DataFrame, labels: list[str]) -> DataFrame:
    name = F.element_at(F.array(*map(F.lit, labels)), _first_largest("probability").cast("int"))
    return rows.withColumns({"prediction": name, "confidence": F.array_max("probability")})


def search_table(spark: SparkSession, results: list[Result]) -> DataFrame:
    """A row per candidate of every family."""
    rows = [(r.family.name, *c, c is r.best, r.test_accuracy if c is r.best else None)
            for r in results for c in r.candidates]
    return spark.createDataFrame(rows, "model string, params string, cv_mean double, "
                                       "cv_std double, is_best boolean, test_accuracy double")


def selected(results: list[Result]) -> Result | None:
    """The family with the best test accuracy, the earlier one on ties."""
    return max((r for r in results if r.test_accuracy is not None),
               key=lambda r: r.test_accuracy, default=None)


def selection_table(spark: SparkSession, results: list[Result]) -> DataFrame:
    """A row per family with its best candidate."""
    chosen = selected(results)
    rows = [(r.family.name, *(r.best or (None, None, None)), r.train_accuracy, r.test_accuracy,
             r is chosen, r.error) for r in results]
    return spark.createDataFrame(rows, "model string, best_params string, cv_mean double, "
                                       "cv_std double, train_accuracy double, "
                                       "test_accuracy double, is_selected boolean, error string")


def prediction_table(data: TrainingData, result: Result) -> DataFrame:
    """Each training row scored by the model that hasn't seen its fold, each test row by the
    refitted model."""
    rows = data.rows.withColumn("probability", _probability(result.family, result.models,
                                                            F.col("fold")))
    return _labelled(rows, data.labels).select(
        F.lit(result.family.name).alias("model"),
        F.when(F.col("split") == "train", "cv").otherwise("test").alias("split"), "fold",
        F.col(ROW_ID).alias("window_key"), "user_id", "label", "prediction", "probability")


def fitted(data: TrainingData, result: Result) -> FittedModel:
    """The refitted best candidate with all that scoring other rows needs."""
    model = result.models[WHOLE]
    shares = M.importances(model)
    summary = {"cv_mean": result.best[1], "cv_std": result.best[2],
               "train_accuracy": result.train_accuracy, "test_accuracy": result.test_accuracy}
    return FittedModel(result.family.name, result.best[0], data.labels, data.feature_names,
                       None if shares is None else shares.tolist(), summary, model)


def score(model: FittedModel, rows: DataFrame, keep: list[str],
          family: M.Family | None = None) -> DataFrame:
    """``keep`` columns, predicted label, confidence and the probability of every label for rows
    with an array column ``features``. Name the ``family`` if it isn't a built-in one."""
    family = family or M.FAMILIES[model.family]
    scored = rows.select(*keep, _probability(family, {WHOLE: model.arrays}).alias("probability"))
    return _labelled(scored, model.labels).select(*keep, "prediction", "confidence", "probability")


def save_model(spark: SparkSession, path: str, model: FittedModel) -> None:
    about = {k: v for k, v in asdict(model).items() if k != "arrays"}
    spark.createDataFrame([(json.dumps(about), M.to_bytes(model.arrays))],
                          "about string, arrays binary").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a saved model; a missing one is an error."""
    from pyspark.errors import AnalysisException
    try:
        row = spark.read.parquet(path).first()
    except AnalysisException as e:
        raise StoreError(f"no saved model at {path}") from e
    return FittedModel(**json.loads(row.about), arrays=M.from_bytes(row.arrays))
