"""Paired significance tests between models on per-unit scores (for example fold accuracy).

Scores are first reduced to one row per (model, unit); pairs of models are then joined on
the unit. The tables involved have one row per model and unit, so the pair join is small.
The p-values are column expressions (Student t) or a small Arrow-batched helper (signed
ranks) over one row per model pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with integer degrees of freedom ``dof``.

    Uses the finite series for P(|T| < t) with θ = atan(|t|/√ν) (Abramowitz and Stegun
    26.7.3 and 26.7.4): for even ν, sin θ · Σ_{k<ν/2} c_k cos^{2k} θ with c_0 = 1 and
    c_k = c_{k−1}(2k − 1)/(2k); for odd ν, (2/π)(θ + sin θ cos θ · Σ_{k<(ν−1)/2} d_k
    cos^{2k} θ) with d_0 = 1 and d_k = d_{k−1}(2k)/(2k + 1).
    """
    nu = dof.cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    c2 = F.pow(F.cos(theta), 2)

    def series(terms: Column, ratio) -> Column:
        acc = F.aggregate(
            F.when(terms > 1, F.sequence(F.lit(1), terms - 1)).otherwise(
                F.array().cast("array<int>")),
            F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
            lambda a, k: F.struct(
                (a["term"] * c2 * ratio(k)).alias("term"),
                (a["total"] + a["term"] * c2 * ratio(k)).alias("total")))
        return F.when(terms >= 1, acc["total"]).otherwise(F.lit(0.0))

    even = F.sin(theta) * series(F.floor(nu / 2).cast("int"), lambda k: (2 * k - 1) / (2 * k))
    odd_sum = series(F.floor((nu - 1) / 2).cast("int"), lambda k: (2 * k) / (2 * k + 1))
    odd = (2 / math.pi) * (theta + F.sin(theta) * F.cos(theta) * odd_sum)
    inside = F.when(nu % 2 == 0, even).otherwise(odd)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - inside))


def paired_differences(scores: DataFrame, model: str = "model", unit: str = "fold",
                       score: str = "accuracy", min_pairs: int = 3) -> DataFrame:
    """``d = score(model_a) − score(model_b)`` per shared unit, for model pairs with
    ``model_a < model_b`` that share at least ``min_pairs`` units. Differences are rounded to 12
    decimals, so that equal ones are equal: 0.9 − 0.8 isn't quite 0.8 − 0.7 in binary."""
    a = scores.select(F.col(model).alias("model_a"), unit, F.col(score).alias("sa"))
    b = scores.select(F.col(model).alias("model_b"), unit, F.col(score).alias("sb"))
    pairs = a.join(b, unit).filter(F.col("model_a") < F.col("model_b"))
    n = F.count(F.lit(1)).over(Window.partitionBy("model_a", "model_b"))
    return (pairs.select("model_a", "model_b", unit, F.round(F.col("sa") - F.col("sb"), 12).alias("d"))
            .withColumn("n", n).filter(F.col("n") >= min_pairs).drop("n"))


def paired_t_test(diffs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per model pair: shared units, mean difference, t, two-sided p and whether p < alpha.
    With no spread in the differences, t and p are NULL and the pair is not significant."""
    stats = diffs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.avg("d").alias("mean_diff"),
        F.stddev_samp("d").alias("s"))
    t = F.when(F.col("s") > 0, F.col("mean_diff") / (F.col("s") / F.sqrt(F.col("n"))))
    with_t = stats.withColumn("t", t)
    p = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("n") - 1))
    return with_t.select("model_a", "model_b", "n", "mean_diff", "t", p.alias("p_value"),
                         F.coalesce(p < alpha, F.lit(False)).alias("significant"))


def _exact_signed_rank_p(n: int, statistic: float) -> float:
    """2·P(W ≤ statistic) for the signed-rank statistic of n untied ranks, capped at 1."""
    counts = np.zeros(n * (n + 1) // 2 + 1)
    counts[0] = 1.0
    for r in range(1, n + 1):
        counts[r:] = counts[r:] + counts[:-r]
    cdf = counts[: int(math.floor(statistic + 1e-9)) + 1].sum() / 2.0 ** n
    return min(1.0, 2.0 * cdf)


def _normal_signed_rank_p(n: int, statistic: float, tie_term: float) -> float:
    mean = n * (n + 1) / 4.0
    var = n * (n + 1) * (2 * n + 1) / 24.0 - tie_term / 48.0
    if var <= 0:
        return float("nan")
    z = (statistic - mean) / math.sqrt(var)
    return min(1.0, math.erfc(abs(z) / math.sqrt(2.0)))


@F.pandas_udf(T.DoubleType())
def _signed_rank_p(n: pd.Series, statistic: pd.Series, tie_term: pd.Series,
                   tied: pd.Series) -> pd.Series:
    out = []
    for k, w, tt, has_ties in zip(n, statistic, tie_term, tied):
        if k is None or pd.isna(k) or k == 0 or pd.isna(w):
            out.append(None)
        elif not has_ties:
            out.append(_exact_signed_rank_p(int(k), float(w)))
        else:
            out.append(_normal_signed_rank_p(int(k), float(w), float(tt)))
    return pd.Series(out, dtype="float64")


def wilcoxon_test(diffs: DataFrame) -> DataFrame:
    """Per model pair: Wilcoxon signed-rank statistic (the smaller rank sum) and two-sided
    p over the non-zero differences. Tied absolute differences share their mean rank; the
    p-value is exact without ties and from the tie-corrected normal law with them."""
    pairs = diffs.select("model_a", "model_b").distinct()
    nz = diffs.filter(F.col("d") != 0).withColumn("ad", F.abs("d"))
    pair = Window.partitionBy("model_a", "model_b")
    tie = Window.partitionBy("model_a", "model_b", "ad")
    ranked = nz.withColumn("r", F.rank().over(pair.orderBy("ad"))).withColumn(
        "t", F.count(F.lit(1)).over(tie))
    ranked = ranked.withColumn("mid", F.col("r") + (F.col("t") - 1) / 2.0)
    sums = ranked.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).cast("int").alias("n_nonzero"),
        F.sum(F.when(F.col("d") > 0, F.col("mid")).otherwise(0.0)).alias("w_pos"),
        F.sum(F.when(F.col("d") < 0, F.col("mid")).otherwise(0.0)).alias("w_neg"),
        F.max("t").alias("max_tie"))
    ties = (ranked.select("model_a", "model_b", "ad", "t").distinct()
            .groupBy("model_a", "model_b")
            .agg(F.sum(F.pow("t", 3) - F.col("t")).alias("tie_term")))
    full = (pairs.join(sums, ["model_a", "model_b"], "left")
            .join(ties, ["model_a", "model_b"], "left"))
    stat = F.when(F.col("n_nonzero") > 0, F.least("w_pos", "w_neg"))
    with_stat = full.withColumn("statistic", stat).withColumn(
        "n_nonzero", F.coalesce("n_nonzero", F.lit(0)).cast("int"))
    p = _signed_rank_p(F.col("n_nonzero"), F.col("statistic"),
                       F.coalesce("tie_term", F.lit(0.0)),
                       F.coalesce(F.col("max_tie") > 1, F.lit(False)))
    return with_stat.select("model_a", "model_b", "n_nonzero", "statistic",
                            F.when(F.col("statistic").isNotNull(), p).alias("p_value"))
