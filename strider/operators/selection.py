"""Feature profiling and selection on a labelled feature table in long form
``(row_id, feature_index, column_name, value, label)``.

Per-feature statistics are grouped aggregates over the long form. The nearest-neighbour
mutual information uses distributed positions (``index_within``) and running counts
(``running_total``) instead of per-feature sorts in one task. Only per-feature results
(one row, or for the correlation greedy pass one matrix, per feature) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strider.functions.special import digamma
from strider.operators.ordering import index_within, running_total

# Feature families, matched in this order by case-sensitive substring of the feature name;
# the first family with a matching word wins.
FAMILY_RULES = [
    ("statistical", ["mean", "std", "var", "min", "max", "median", "q25", "q75", "iqr"]),
    ("time_domain", ["skewness", "kurtosis", "rms", "zero_crossing"]),
    ("frequency_domain", ["freq", "spectral", "band"]),
    ("peak_detection", ["peak"]),
    ("cross_axis", ["correlation", "svm", "tilt"]),
    ("energy", ["energy", "power"]),
]


def feature_family(name: Column) -> Column:
    expr = None
    for family, words in FAMILY_RULES:
        cond = None
        for w in words:
            c = name.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))


def feature_profile(long: DataFrame) -> DataFrame:
    """Per feature: mean, sample variance and std, and ``std / |mean|`` (∞ when the mean
    is 0)."""
    stats = long.groupBy("feature_index", "column_name").agg(
        F.avg("value").alias("mean"), F.var_samp("value").alias("var"),
        F.stddev_samp("value").alias("std"))
    cv = F.when(F.col("mean") == 0, F.lit(float("inf"))).otherwise(
        F.col("std") / F.abs(F.col("mean")))
    return stats.select(F.col("feature_index").cast("int"), "column_name", "mean", "var",
                        "std", cv.alias("coefficient_of_variation"))


def top_features(scores: DataFrame, score: str, n: int, tie: str, rank_name: str = "rank"
                 ) -> DataFrame:
    """The ``n`` features with the largest ``score``, ranked from 1 (ties by ``tie``).
    The input has one row per feature."""
    order = Window.orderBy(F.desc(score), F.asc(tie))
    return (scores.withColumn(rank_name, F.row_number().over(order).cast("int"))
            .filter(F.col(rank_name) <= n))


def family_profile(profile: DataFrame) -> DataFrame:
    """Per feature family: number of features, mean and largest variance."""
    return (profile.withColumn("family", feature_family(F.col("column_name")))
            .groupBy("family").agg(F.count(F.lit(1)).alias("n_features"),
                                   F.avg("var").alias("mean_variance"),
                                   F.max("var").alias("max_variance")))


def standardize(long: DataFrame, fit_rows: Column) -> DataFrame:
    """Z-scores of every value with per-feature mean and population std fitted on the rows
    where ``fit_rows`` holds; ``x − mean`` where that std is 0."""
    fit = long.filter(fit_rows).groupBy("feature_index").agg(
        F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("value") - F.col("mu")) / F.col("sd")).otherwise(
        F.col("value") - F.col("mu"))
    return long.join(F.broadcast(fit), "feature_index", "left").select(
        "row_id", F.col("feature_index").cast("int"), z.alias("z"))


def mutual_information(long: DataFrame, k_max: int = 3) -> DataFrame:
    """Mutual information (nats) between each feature and the label, by the
    nearest-neighbour estimator for a continuous feature and a discrete label.

    Classes with one row are dropped. For each row with class size n_c, k = min(k_max,
    n_c − 1), r is the distance to its k-th nearest neighbour of the same class, and m the
    number of rows of any class strictly within r, itself included. Then
    ``mi = max(0, ψ(N) + mean ψ(k) − mean ψ(n_c) − mean ψ(m))``. A row with k equal
    values in its class has r = 0 and counts only itself.
    """
    sizes = long.groupBy("feature_index", "label").agg(F.count(F.lit(1)).alias("n_c"))
    rows = long.join(sizes, ["feature_index", "label"]).filter(F.col("n_c") >= 2)
    total = rows.groupBy("feature_index").agg(F.count(F.lit(1)).alias("n_all"))
    rows = rows.join(F.broadcast(total), "feature_index").select(
        "feature_index", "label", "row_id", F.col("value").alias("x"), "n_c", "n_all",
        F.least(F.lit(k_max), F.col("n_c") - 1).cast("int").alias("k"))

    # Position within (feature, class) by value; the k nearest same-class rows of a row
    # are among the k positions on either side.
    pos = index_within(rows, ["feature_index", "label"], [F.col("x").asc(),
                                                          F.col("row_id").asc()], "p")
    offsets = [o for o in range(-k_max, k_max + 1) if o != 0]
    probes = pos.select("feature_index", "label", "row_id", "x", "k", "p",
                        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("o"))
    probes = probes.withColumn("tp", F.col("p") + F.col("o"))
    near = probes.join(pos.select("feature_index", "label", F.col("p").alias("tp"),
                                  F.col("x").alias("xn")), ["feature_index", "label", "tp"])
    radius = (near.groupBy("feature_index", "row_id", "x", "k")
              .agg(F.sort_array(F.collect_list(F.struct(F.abs(F.col("xn") - F.col("x")).alias("r"),
                                                        "xn"))).alias("d"))
              .select("feature_index", "row_id", "x", F.element_at("d", F.col("k")).alias("d"))
              .select("feature_index", "row_id", "x", "d.r", "d.xn"))
    # The neighbour's own value bounds its side: x ± r may round past it and count it in.
    upper = F.when(F.col("xn") > F.col("x"), F.col("xn")).otherwise(F.col("x") + F.col("r"))
    lower = F.when(F.col("xn") < F.col("x"), F.col("xn")).otherwise(F.col("x") - F.col("r"))

    # m: rows of any class with |x' − x| < r, from running counts over values and the two
    # ends of each row's interval. At equal positions an upper end sorts before values
    # (strictly below) and a lower end after them (at or below).
    values = pos.select("feature_index", F.col("x").alias("v"), F.lit(1).alias("kind"),
                        F.lit(1).cast("long").alias("w"), F.col("row_id"))
    hi = radius.select("feature_index", upper.alias("v"),
                       F.lit(0).alias("kind"), F.lit(0).cast("long").alias("w"), "row_id")
    lo = radius.select("feature_index", lower.alias("v"),
                       F.lit(2).alias("kind"), F.lit(0).cast("long").alias("w"), "row_id")
    events = values.unionByName(hi).unionByName(lo)
    counted = running_total(events, ["feature_index"],
                            [F.col("v").asc(), F.col("kind").asc(), F.col("row_id").asc()],
                            "below", "w")
    ends = counted.filter(F.col("kind") != 1).groupBy("feature_index", "row_id").agg(
        F.max(F.when(F.col("kind") == 0, F.col("below"))).alias("lt_hi"),
        F.max(F.when(F.col("kind") == 2, F.col("below"))).alias("le_lo"))
    per_row = (pos.select("feature_index", "row_id", "n_c", "n_all", "k")
               .join(ends, ["feature_index", "row_id"])
               .withColumn("m", F.col("lt_hi") - F.col("le_lo")))
    per_feature = per_row.groupBy("feature_index").agg(
        F.first("n_all").alias("n"), F.avg(digamma(F.col("k"))).alias("pk"),
        F.avg(digamma(F.col("n_c"))).alias("pn"),
        F.avg(digamma(F.greatest(F.col("m"), F.lit(1)))).alias("pm"))
    mi = F.greatest(F.lit(0.0), digamma(F.col("n")) + F.col("pk") - F.col("pn") - F.col("pm"))
    names = long.select("feature_index", "column_name").distinct()
    return (names.join(per_feature.select("feature_index", mi.alias("mi")), "feature_index",
                       "left")
            .select(F.col("feature_index").cast("int"), "column_name",
                    F.coalesce(F.col("mi"), F.lit(0.0)).alias("mi")))


def greedy_uncorrelated(variances: list[tuple[int, str, float]], corr, n: int,
                        threshold: float = 0.9) -> list[tuple[int, int, str, float]]:
    """Greedy choice over a correlation matrix (list of lists, NaN where undefined): take
    the remaining feature of largest variance (ties: lowest index), drop those with
    ``|r| > threshold`` to it; repeat until ``n`` are chosen or none remain."""
    import math

    pos = {fi: i for i, (fi, _, _) in enumerate(variances)}
    remaining = sorted(variances, key=lambda t: (-(t[2] if t[2] is not None else -math.inf),
                                                 t[0]))
    chosen = []
    while remaining and len(chosen) < n:
        fi, name, var = remaining.pop(0)
        chosen.append((len(chosen) + 1, fi, name, var))
        row = corr[pos[fi]]
        remaining = [t for t in remaining
                     if not (row[pos[t[0]]] is not None and not math.isnan(row[pos[t[0]]])
                             and abs(row[pos[t[0]]]) > threshold)]
    return chosen


def stratified_split(rows: DataFrame, label: str, row_id: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded split keeping each class's share: exactly ``ceil(share·N)`` test rows, each
    class getting ``floor`` or ``ceil`` of ``share·n_c`` (largest remainders first).

    Rows are ranked within their class by a seeded hash of their id, with the distributed
    ``index_within``; quotas come from the per-class counts.
    """
    from fractions import Fraction

    share = Fraction(test_share).limit_denominator(10 ** 6)
    num, den = share.numerator, share.denominator
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    total = counts.select(F.sum("n_c")).scalar()
    wanted = F.floor((total * num + (den - 1)) / den)
    base = F.floor(F.col("n_c") * num / den).cast("long")
    rem = F.col("n_c") * num - base * den
    everything = Window.partitionBy()
    by_rem = Window.orderBy(F.desc("rem"), F.asc(label))
    quotas = (counts.withColumns({"base": base, "rem": rem})
              .withColumn("extra_rank", F.row_number().over(by_rem))
              .withColumn("extras", wanted - F.sum("base").over(everything))
              .withColumn("quota", F.col("base") + F.when(F.col("extra_rank") <= F.col("extras"),
                                                          1).otherwise(0))
              .select(label, "quota"))
    ranked = index_within(
        rows.select(label, row_id).withColumn("h", F.xxhash64(F.lit(seed), F.col(row_id))),
        [label], [F.col("h").asc(), F.col(row_id).asc()], "rank")
    return (ranked.join(F.broadcast(quotas), label)
            .select(row_id, F.col(label).alias("label"),
                    F.when(F.col("rank") < F.col("quota"), F.lit("test"))
                    .otherwise(F.lit("train")).alias("split")))


def stratified_folds(rows: DataFrame, label: str, row_id: str, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Seeded, class-balanced fold numbers 0 … k−1: within a class rows are ranked by a
    seeded hash and dealt round-robin, each class starting where the previous one ended, so
    fold sizes differ by at most one within a class and overall."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    start = counts.withColumn(
        "start", F.coalesce(F.sum("n_c").over(Window.orderBy(label).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = index_within(
        rows.select(label, row_id).withColumn("h", F.xxhash64(F.lit(seed), F.lit("fold"),
                                                              F.col(row_id))),
        [label], [F.col("h").asc(), F.col(row_id).asc()], "rank")
    return (ranked.join(F.broadcast(start.select(label, "start")), label)
            .select(row_id, F.col(label).alias("label"),
                    F.pmod(F.col("rank") + F.col("start"), F.lit(k)).cast("int").alias("fold")))
