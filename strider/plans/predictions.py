"""Jobs over stored prediction tables: confusion counts, per-class and overall metrics,
ROC AUC, confidence, per-user metrics, fold stability, leaderboards and significance tests.

Groups are (model, split); split ``cv`` pools all folds unless a job is about folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.operators import evaluation as E
from strider.operators import significance as S
from strider.session import run_folder
from strider.sources.tables import read_table

# The activities that a prediction's probabilities stand for, in their order.
ACTIVITIES = ["cycling", "jogging", "lying", "sitting", "stairs_down", "stairs_up", "standing",
              "walking"]

GROUPS = ["model", "split"]


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(predictions(spark, tables_dir), GROUPS)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_report(predictions(spark, tables_dir), GROUPS)


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.overall_metrics(predictions(spark, tables_dir), GROUPS)


def confusion_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_analysis(predictions(spark, tables_dir), GROUPS)


def most_confused_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.most_confused_pairs(predictions(spark, tables_dir), GROUPS)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir)
    return E.roc_auc(preds, GROUPS, ACTIVITIES)


def confidence_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = predictions(spark, tables_dir)
    return E.confidence_metrics(preds, GROUPS, ACTIVITIES)


def prediction_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.prediction_entropy(predictions(spark, tables_dir), GROUPS)


def user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.user_metrics(predictions(spark, tables_dir), [*GROUPS, "user_id"])


def fold_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fold_stability(predictions(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.model_leaderboard(predictions(spark, tables_dir))


def composite_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.composite_ranking(model_leaderboard(spark, tables_dir))


def paired_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    folds = E.fold_accuracies(predictions(spark, tables_dir))
    return S.paired_t_test(S.paired_differences(folds))


def wilcoxon_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    folds = E.fold_accuracies(predictions(spark, tables_dir))
    return S.wilcoxon_test(S.paired_differences(folds))


def ensemble_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard with the averaged models as one more model, ``ensemble``. Each window keeps
    the fold in which the single models were scored on it."""
    preds = predictions(spark, tables_dir)
    folds = preds.groupBy("split", "window_key", "label").agg(F.min("fold").alias("fold"))
    mixed = E.ensemble(preds, ACTIVITIES).join(folds, ["split", "window_key", "label"])
    columns = ["model", "split", "fold", "window_key", "label", "prediction", "probability"]
    return E.model_leaderboard(preds.select(*columns).unionByName(
        mixed.withColumn("model", F.lit("ensemble")).select(*columns)))


def model_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All models' averaged predictions. Where the average ranks among the single models is written
    to a leaderboard table below the shared folder."""
    ensemble_leaderboard(spark, tables_dir).write.parquet(run_folder(spark, "ensemble-leaderboard"))
    return E.ensemble(predictions(spark, tables_dir), ACTIVITIES).drop("probability")
