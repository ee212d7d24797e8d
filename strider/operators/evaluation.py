"""Evaluation over prediction tables of any size and from any model.

A prediction table holds one row per scored window: grouping columns (model, split, fold,
user, ...), the true ``label``, the ``prediction`` and the class ``probability`` array.
Every metric starts from one aggregate of (group, label, prediction) cells, which is small
whatever the table's size; the rest works on those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strider.operators.ordering import running_total


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0 when ``den`` is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_cells(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Rows per (group, label, prediction) with a row."""
    return preds.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def group_classes(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Every value seen in a group as label or prediction."""
    return (cells.select(*groups, F.col("label").alias("class"))
            .unionByName(cells.select(*groups, F.col("prediction").alias("class")))
            .distinct())


def confusion_matrix(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Counts of every ordered (label, prediction) pair of a group's classes, zero cells
    included, with each cell's share of its label's rows."""
    cells = confusion_cells(preds, groups)
    classes = group_classes(cells, groups)
    grid = (classes.withColumnRenamed("class", "label")
            .join(classes.withColumnRenamed("class", "prediction"), groups))
    full = grid.join(cells, [*groups, "label", "prediction"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    label_rows = F.sum("n").over(Window.partitionBy(*groups, "label"))
    return full.select(*groups, "label", "prediction", "n",
                       _ratio(F.col("n"), label_rows).alias("share"))


def class_counts(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and class: tp, rows predicted as the class and rows labelled with it."""
    sides = cells.select(*groups, F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("n").alias("support"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast("long").alias("tp")),
    )).alias("s")).select(*groups, "s.*")
    return sides.groupBy(*groups, "class").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"),
        F.sum("support").alias("support"))


def classification_report(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and class: precision, recall, F1, support and accuracy (the class's own
    hit rate); a ratio with a zero denominator is 0."""
    counts = class_counts(confusion_cells(preds, groups), groups)
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return counts.select(
        *groups, F.col("class").alias("label"), p.alias("precision"), r.alias("recall"),
        _ratio(2 * p * r, p + r).alias("f1"), F.col("support").cast("bigint"),
        r.alias("accuracy"))


def overall_metrics(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: accuracy, macro and support-weighted precision, recall and F1, rows and
    the number of true classes. Macro averages run over true and predicted classes."""
    counts = class_counts(confusion_cells(preds, groups), groups)
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    per_class = counts.select(*groups, "tp", "support", p.alias("p"), r.alias("r"),
                              _ratio(2 * p * r, p + r).alias("f1"))
    support = F.sum("support")
    return per_class.groupBy(*groups).agg(
        _ratio(F.sum("tp"), support).alias("accuracy"),
        F.avg("p").alias("macro_precision"),
        F.avg("r").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("p") * F.col("support")), support).alias("weighted_precision"),
        _ratio(F.sum(F.col("r") * F.col("support")), support).alias("weighted_recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), support).alias("weighted_f1"),
        support.cast("bigint").alias("support"),
        F.count_if(F.col("support") > 0).cast("int").alias("n_classes"),
    )


def confusion_analysis(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and class: tp, fp, fn, tn with precision, recall, specificity, F1 and
    support, and the group's overall accuracy on every row."""
    counts = class_counts(confusion_cells(preds, groups), groups)
    g = Window.partitionBy(*groups)
    total = F.sum("support").over(g)
    tp, fp, fn = F.col("tp"), F.col("predicted") - F.col("tp"), F.col("support") - F.col("tp")
    tn = total - tp - fp - fn
    p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return counts.select(
        *groups, F.col("class").alias("label"), tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"), p.alias("precision"), r.alias("recall"),
        _ratio(tn, tn + fp).alias("specificity"), _ratio(2 * p * r, p + r).alias("f1"),
        (tp + fn).cast("bigint").alias("support"),
        _ratio(F.sum("tp").over(g), total).alias("overall_accuracy"))


def most_confused_pairs(preds: DataFrame, groups: list[str], top: int = 10) -> DataFrame:
    """Per group, the ``top`` most frequent misclassifications (by count, then label, then
    prediction) with their share of the label's rows."""
    cells = confusion_cells(preds, groups)
    label_rows = F.sum("n").over(Window.partitionBy(*groups, "label"))
    with_share = cells.withColumn("pct", F.lit(100.0) * F.col("n") / label_rows)
    order = Window.partitionBy(*groups).orderBy(F.desc("n"), "label", "prediction")
    wrong = with_share.filter(F.col("label") != F.col("prediction"))
    return (wrong.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= top)
            .select(*groups, "rank", "label", "prediction", "n", "pct"))


def _class_scores(classes: list[str]) -> Column:
    """The probability array, after a check that it holds one value per class."""
    scores = F.col("probability")
    return F.when(scores.isNull() | (F.size(scores) == len(classes)), scores).otherwise(
        F.raise_error(F.lit(f"a probability array doesn't hold {len(classes)} values")))


def roc_auc(preds: DataFrame, groups: list[str], classes: list[str]) -> DataFrame:
    """One-vs-rest ROC AUC of each class from its probability column, with ``macro`` and
    positive-weighted ``weighted`` averages over the classes that have both positives and
    negatives.

    Scores are counted per (group, class, score), and the negatives below each score come
    from the distributed ``running_total``, so ties count one half and no group is sorted
    in one task.
    """
    names = F.array(*[F.lit(c) for c in classes])
    scored = preds.select(*groups, "label", F.posexplode(_class_scores(classes)).alias("i", "score"))
    scored = scored.withColumn("class", names[F.col("i")])
    pos = F.col("label") == F.col("class")
    counts = scored.groupBy(*groups, "class", "score").agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))
    cum = running_total(counts, [*groups, "class"], [F.col("score").asc()], "neg_below",
                        "neg")
    per_class = cum.groupBy(*groups, "class").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("u") / (F.col("n_pos") * F.col("n_neg")))
    classes_df = per_class.select(*groups, "class", auc.alias("auc"),
                                  F.col("n_pos").cast("bigint"))
    defined = classes_df.filter(F.col("auc").isNotNull())
    averages = defined.groupBy(*groups).agg(
        F.avg("auc").alias("macro"),
        (F.sum(F.col("auc") * F.col("n_pos")) / F.sum("n_pos")).alias("weighted"),
        F.sum("n_pos").cast("bigint").alias("n_pos"))
    avg_rows = averages.select(*groups, F.explode(F.array(
        F.struct(F.lit("macro").alias("class"), F.col("macro").alias("auc"),
                 F.col("n_pos").alias("n_pos")),
        F.struct(F.lit("weighted").alias("class"), F.col("weighted").alias("auc"),
                 F.col("n_pos").alias("n_pos")),
    )).alias("a")).select(*groups, "a.*")
    return classes_df.unionByName(avg_rows)


def confidence_metrics(preds: DataFrame, groups: list[str], classes: list[str],
                       threshold: float = 0.8) -> DataFrame:
    """Per group: mean top probability, share of rows at or above ``threshold`` and the
    accuracy of the arg-max class on those rows (0 when there are none)."""
    names = F.array(*[F.lit(c) for c in classes])
    preds = preds.withColumn("probability", _class_scores(classes))
    conf = F.array_max("probability")
    top = names[F.array_position("probability", conf) - 1]
    rows = preds.select(*groups, "label", conf.alias("conf"), top.alias("top"))
    high = F.col("conf") >= threshold
    return rows.groupBy(*groups).agg(
        F.lit(threshold).alias("threshold"),
        F.avg("conf").alias("mean_confidence"),
        (F.count_if(high) / F.count(F.lit(1))).alias("high_conf_share"),
        _ratio(F.count_if(high & (F.col("top") == F.col("label"))).cast("double"),
               F.count_if(high)).alias("high_conf_accuracy"))


def prediction_entropy(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: mean of ``−Σ p·ln(p + 1e-15)`` over the rows' probability arrays."""
    h = F.aggregate("probability", F.lit(0.0).cast("double"),
                    lambda acc, p: acc - p * F.log(p + F.lit(1e-15)))
    return preds.groupBy(*groups).agg(F.avg(h).alias("mean_entropy"))


def group_accuracy(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Share of rows with label equal to prediction, per group."""
    return preds.groupBy(*groups).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"))


def user_metrics(preds: DataFrame, groups: list[str]) -> DataFrame:
    """Per group (ending with the user): rows, accuracy and weighted F1."""
    overall = overall_metrics(preds, groups)
    rows = preds.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    return overall.join(rows, groups).select(*groups, "rows", "accuracy", "weighted_f1")


def fold_accuracies(preds: DataFrame, model: str = "model") -> DataFrame:
    """Accuracy per (model, fold) over the cross-validation rows."""
    cv = preds.filter((F.col("split") == "cv") & F.col("fold").isNotNull())
    return group_accuracy(cv, [model, "fold"]).select(model, "fold", "accuracy")


def fold_stability(preds: DataFrame) -> DataFrame:
    """Per model: number of folds, min, quartiles and max of fold accuracy, and the test
    accuracy."""
    folds = fold_accuracies(preds).groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.min("accuracy").alias("min"),
        F.percentile("accuracy", F.lit(0.25)).alias("q25"),
        F.percentile("accuracy", F.lit(0.5)).alias("median"),
        F.percentile("accuracy", F.lit(0.75)).alias("q75"),
        F.max("accuracy").alias("max"))
    test = group_accuracy(preds.filter(F.col("split") == "test"), ["model"]).select(
        "model", F.col("accuracy").alias("test_accuracy"))
    models = preds.select("model").distinct()
    return (models.join(folds, "model", "left").join(test, "model", "left")
            .select("model", "n_folds", "min", "q25", "median", "q75", "max",
                    "test_accuracy"))


def verdict(accuracy: Column) -> Column:
    """An accuracy in plain words."""
    return (F.when(accuracy < 0.70, F.lit("low")).when(accuracy < 0.85, F.lit("moderate"))
            .when(accuracy.isNotNull(), F.lit("good")))


def model_leaderboard(preds: DataFrame) -> DataFrame:
    """Per model: test accuracy and weighted metrics, mean and population spread of fold
    accuracy (0 without folds), rank by test accuracy and a plain verdict."""
    test = overall_metrics(preds.filter(F.col("split") == "test"), ["model"]).select(
        "model", F.col("accuracy").alias("test_accuracy"), "weighted_precision",
        "weighted_recall", "weighted_f1")
    cv = fold_accuracies(preds).groupBy("model").agg(
        F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std"))
    models = preds.select("model").distinct()
    board = (models.join(test, "model", "left").join(cv, "model", "left")
             .withColumns({"cv_mean": F.coalesce("cv_mean", F.lit(0.0)),
                           "cv_std": F.coalesce("cv_std", F.lit(0.0))}))
    order = Window.orderBy(F.desc_nulls_last("test_accuracy"), "model")
    return board.select("model", "test_accuracy", "weighted_precision", "weighted_recall",
                        "weighted_f1", "cv_mean", "cv_std",
                        F.row_number().over(order).cast("int").alias("rank"),
                        verdict(F.col("test_accuracy")).alias("verdict"))


def composite_ranking(board: DataFrame) -> DataFrame:
    """Rank models by ``0.4·test accuracy + 0.3·weighted F1 + 0.3·CV mean``."""
    score = (0.4 * F.col("test_accuracy") + 0.3 * F.col("weighted_f1")
             + 0.3 * F.col("cv_mean"))
    scored = board.select("model", score.alias("score"))
    order = Window.orderBy(F.desc_nulls_last("score"), "model")
    return scored.select("model", "score", F.row_number().over(order).cast("int").alias("rank"))


def ensemble(preds: DataFrame, classes: list[str], tolerance: float = 1e-9) -> DataFrame:
    """The models' class probabilities averaged score by score: a row for each split, window_key and
    label, with the number of distinct models, prediction, confidence and the averages as
    ``probability``. Every row weighs the same; a model that skipped a window takes no part there.
    Averages within ``tolerance`` of the largest count as equal to it, and the first class wins."""
    means = F.array(*[F.avg(F.get("probability", F.lit(i))) for i in range(len(classes))])
    mixed = preds.groupBy("split", "window_key", "label").agg(
        F.count_distinct("model").cast("int").alias("models"), means.alias("probability"))
    mixed = mixed.withColumn("top", F.array_max("probability"))
    first = F.array_position(F.transform("probability", lambda p: p >= F.col("top") - tolerance), F.lit(True))
    mixed = mixed.withColumn("at", first.cast("int"))
    return mixed.select("split", "window_key", "label", "models",
                        F.get(F.array(*map(F.lit, classes)), F.col("at") - 1).alias("prediction"),
                        F.get("probability", F.col("at") - 1).alias("confidence"), "probability")
