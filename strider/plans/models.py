"""Training and scoring jobs: per-family grid searches on the benchmark features, selection
across families, cross-validation, importances, batch scoring, hold-out evaluation and the
model store.

A search is kept below the shared folder under the state of its source tables. Jobs that need its
model reuse it; changed tables start a new search.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.ml import models as M
from strider.ml import training as TR
from strider.operators import evaluation as E
from strider.operators.selection import feature_family
from strider.plans import benchmark as B
from strider.session import file_system, run_folder, storage_path

BENCHMARK_TABLES = ["har_windows", "activity_codes", "har_feature_names"]
RUN_VERSION = "5"


def official_split(rows: DataFrame) -> DataFrame:
    """The benchmark's own assignment of windows to training and test."""
    return rows.select(F.col("window_row").alias(TR.ROW_ID),
                       F.when(F.col("dataset_split") == "test", "test").otherwise("train")
                       .alias("split"))


def benchmark_training(spark: SparkSession, tables_dir: str, **options) -> TR.TrainingData:
    rows = B.benchmark_rows(spark, tables_dir)
    names = [r.column_name for r in B.dictionary(spark, tables_dir).orderBy("feature_index")
             .collect()]
    return TR.prepare(rows, "window_row", "activity", "features", names, user="subject", **options)


def run_for(spark: SparkSession, kind: str, tables_dir: str, tables: list[str],
            families: list[str] | None) -> tuple[str, bool]:
    """Folder of a finished run over these very tables, or a new folder, and whether it is
    finished. A note under the tables' sizes and times of change leads to the folder; it is
    written last, so that a broken run is never taken for a finished one."""
    state = []
    for table in tables:
        fs, path = file_system(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")
        held = fs.getContentSummary(path)
        state.append([str(path), held.getLength(), held.getFileCount(),
                      fs.getFileStatus(path).getModificationTime()])
    key = hashlib.sha256(json.dumps([kind, state, families, RUN_VERSION]).encode()).hexdigest()
    path = storage_path(spark, "model_runs", f"{kind}-{key[:16]}")
    fs, target = file_system(spark, path)
    attempts = [s.getPath().toString() for s in fs.listStatus(target)] if fs.exists(target) else []
    for attempt in sorted(attempts):
        if fs.exists(file_system(spark, f"{attempt}/summary/_SUCCESS")[1]):
            return attempt, True
    return f"{path}/{run_folder(spark, 'run').rsplit('/', 1)[1]}", False


def run_selection(data: TR.TrainingData, path: str, families: list[str] | None = None) -> None:
    """Search the families (all by default). Write every candidate, each family's prediction
    table, the leaderboard, the selected model and last the summary below ``path``."""
    spark = data.rows.sparkSession
    results = TR.search(data, [M.FAMILIES[f] for f in families or M.FAMILIES])
    TR.search_table(spark, results).write.parquet(f"{path}/candidates")
    chosen = TR.selected(results)
    if chosen:
        for r in results:
            if r.error is None:
                TR.prediction_table(data, r).select(
                    F.concat_ws(":", "model", "window_key").alias("k"), "*").withColumn(
                    "prediction_id", F.xxhash64("k")).drop("k").write.mode("append").parquet(
                    f"{path}/predictions")
        E.model_leaderboard(spark.read.parquet(f"{path}/predictions")).write.parquet(
            f"{path}/leaderboard")
        TR.save_model(spark, f"{path}/model", TR.fitted(data, chosen))
    TR.selection_table(spark, results).write.parquet(f"{path}/summary")


def benchmark_selection(spark: SparkSession, tables_dir: str,
                        families: list[str] | None = None) -> str:
    """Folder of the benchmark model-selection run for these tables, running it if needed."""
    path, done = run_for(spark, "benchmark", tables_dir, BENCHMARK_TABLES, families)
    if not done:
        run_selection(benchmark_training(spark, tables_dir), path, families)
    return path


def _candidates(spark: SparkSession, tables_dir: str, family: M.Family) -> DataFrame:
    """The family's searched candidates; its fitted best one stays in the run's folder."""
    path = benchmark_selection(spark, tables_dir, [family.name])
    return spark.read.parquet(f"{path}/candidates").drop("model")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir, M.LOGISTIC)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir, M.FOREST)


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir, M.BOOSTING)


def train_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir, M.SVM)


def activity_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(benchmark_selection(spark, tables_dir) + "/summary")


def cross_validate(spark: SparkSession, tables_dir: str, n_folds: int = 10) -> DataFrame:
    """Ten stratified, seeded folds over all modelling rows with an untuned random forest;
    accuracy and weighted precision, recall and F1 per held-out fold."""
    rows = B.benchmark_rows(spark, tables_dir)
    everything = rows.select(F.col("window_row").alias(TR.ROW_ID), F.lit("train").alias("split"))
    data = benchmark_training(spark, tables_dir, split=everything, n_folds=n_folds)
    untuned = M.Family("random_forest", [M.Candidate("default", {})], M.fit_forest,
                       M.forest_probabilities)
    [result] = TR.search(data, [untuned])
    if result.error:
        raise ValueError(result.error)
    per_fold = E.overall_metrics(TR.prediction_table(data, result), ["fold"])
    metrics = [("accuracy", "accuracy"), ("precision_weighted", "weighted_precision"),
               ("recall_weighted", "weighted_recall"), ("f1_weighted", "weighted_f1")]
    long = per_fold.select("fold", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).alias("v")) for m, c in metrics
    ])).alias("m")).select("fold", "m.*")
    return long.groupBy("metric").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "v"))),
                    lambda s: s["v"]).alias("fold_values"),
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))


def selected_model(spark: SparkSession, tables_dir: str) -> TR.FittedModel:
    return TR.load_model(spark, benchmark_selection(spark, tables_dir) + "/model")


def model_importance(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The selected model's most important features with their family and share."""
    model = selected_model(spark, tables_dir)
    df = spark.createDataFrame(list(zip(model.feature_names, model.importances or [])),
                               "column_name string, importance double")
    order = Window.orderBy(F.desc("importance"), "column_name")
    ranked = df.withColumn("rank", F.row_number().over(order).cast("int")).filter(
        F.col("rank") <= top)
    total = F.sum("importance").over(Window.partitionBy())
    running = F.sum("importance").over(Window.orderBy("rank").rowsBetween(
        Window.unboundedPreceding, 0))
    return ranked.select("rank", "column_name", feature_family(F.col("column_name")).alias("family"),
                         "importance", (F.col("importance") / total).alias("share"),
                         (running / total).alias("cumulative_share"))


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every modelling row with the selected model."""
    return TR.score(selected_model(spark, tables_dir), B.benchmark_rows(spark, tables_dir),
                    ["window_row"])


def holdout_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the selected family with its best parameters on the benchmark's own training
    split and report metrics on its test split; the class report and confusion matrix are
    written to a folder of this run."""
    best = selected_model(spark, tables_dir)
    family = M.FAMILIES[best.family]
    only = M.Family(family.name, [c for c in family.candidates if c.params == best.params],
                    family.fit, family.probabilities)
    data = benchmark_training(spark, tables_dir,
                              split=official_split(B.benchmark_rows(spark, tables_dir)))
    [result] = TR.search(data, [only])
    if result.error:
        raise ValueError(result.error)
    preds = TR.prediction_table(data, result).where("split = 'test'")
    path = run_folder(spark, "holdout")
    E.classification_report(preds, ["model"]).write.parquet(f"{path}/report")
    E.confusion_matrix(preds, ["model"]).write.parquet(f"{path}/confusion")
    return E.overall_metrics(preds, ["model"]).select(
        "model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "support")


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the selected model with its metadata to a fresh folder, reload it in a new
    session and score the test rows of the stratified split."""
    path = run_folder(spark, "model-store")
    TR.save_model(spark, path, selected_model(spark, tables_dir))
    fresh = spark.newSession()
    data = benchmark_training(fresh, tables_dir)
    rows = data.rows.where("split = 'test'").withColumnRenamed(TR.ROW_ID, "window_row")
    return TR.score(TR.load_model(fresh, path), rows, ["window_row"]).drop("probability")


def _fit_neighbourhoods(x, y, n_classes, softness=1.0) -> M.Model:
    centres = np.stack([x[y == c].mean(axis=0) if (y == c).any() else np.full(x.shape[1], 1e3)
                        for c in range(n_classes)])
    return {"centres": centres, "softness": np.array(softness * x.shape[1])}


def _neighbourhood_probabilities(model: M.Model, x) -> np.ndarray:
    distance = np.stack([((x - c) ** 2).sum(axis=1) for c in model["centres"]], axis=1)
    return M.softmax(-distance / model["softness"])


NEAREST_CENTRE = M.Family("nearest_centre", [
    M.Candidate(f"softness={s}", {"softness": s}) for s in [0.1, 1.0]],
    _fit_neighbourhoods, _neighbourhood_probabilities)


def custom_model(spark: SparkSession, tables_dir: str,
                 family: M.Family = NEAREST_CENTRE) -> DataFrame:
    """A classifier of the user's own joins the search, with its own grid and the same split, folds
    and scaling as the built-in families. The default one compares a window with each activity's
    mean."""
    results = TR.search(benchmark_training(spark, tables_dir), [family])
    return TR.search_table(spark, results)
