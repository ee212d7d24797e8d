"""Table profiles of sample tables: format validation, missing values, value distributions,
numeric summaries, histograms, correlations, distinct counts and class balance.

Each profile is one or two aggregates over the whole table; only the small aggregated
result is reshaped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strider.operators.ordering import running_total
from strider.schema import AXES


def _missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def validate_samples(df: DataFrame, axes: list[str] = AXES, limit: float = 20.0,
                     min_rows: int = 100) -> DataFrame:
    """The four format rules, one row per rule and column, then the overall verdict.

    For each axis: ``present``, ``numeric``, ``in_range`` (every non-missing value within
    ±limit; ``value`` is the largest absolute value). Then ``min_rows`` (``value`` is the
    row count) and ``valid``, true when every other row passed. NaN counts as missing.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = {a: a in fields and isinstance(fields[a], T.NumericType) for a in axes}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for a in axes:
        if numeric[a]:
            v = F.when(~_missing(df, a), F.abs(F.col(a).cast("double")))
            aggs.append(F.max(v).alias(f"__max_{a}"))
    stats = df.agg(*aggs)
    rows = []
    for a in axes:
        rows.append((F.lit("present"), F.lit(a), F.lit(a in fields), F.lit(None)))
        rows.append((F.lit("numeric"), F.lit(a), F.lit(numeric[a]), F.lit(None)))
        if numeric[a]:
            mx = F.col(f"__max_{a}")
            rows.append((F.lit("in_range"), F.lit(a), F.coalesce(mx <= limit, F.lit(True)), mx))
        else:
            rows.append((F.lit("in_range"), F.lit(a), F.lit(False), F.lit(None)))
    rows.append((F.lit("min_rows"), F.lit(None), F.col("__rows") >= min_rows,
                 F.col("__rows").cast("double")))
    all_passed = rows[0][2]
    for r in rows[1:]:
        all_passed = all_passed & r[2]
    rows.append((F.lit("valid"), F.lit(None), all_passed, F.lit(None)))
    structs = [F.struct(r.cast("string").alias("rule"), c.cast("string").alias("column"),
                        p.cast("boolean").alias("passed"), v.cast("double").alias("value"))
               for r, c, p, v in rows]
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, type name, missing values (NULL, and NaN for
    floating columns) and the table's row count."""
    aggs = [F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"__m{i}").cast("bigint").alias("missing"),
                        F.col("__rows").cast("bigint").alias("row_count"))
               for i, c in enumerate(df.columns)]
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def value_distribution(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Rows per value of each dimension column (NULL values left out), with the percentage
    share within the dimension and a rank by count (ties by value)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions
    ])).alias("p")
    counts = (df.select(pairs).select("p.*").filter(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n")))
    by_dim = Window.partitionBy("dimension")
    ranked = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "dimension", "value", "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(by_dim)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact linearly interpolated quantiles of each column, as ``(column, p, value)``.

    Values are counted per distinct value, running counts are taken with the distributed
    ``running_total``, and only the few distinct values at the wanted ranks are kept, so no
    task ever holds a whole column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_total(counts, ["column"], [F.col("value").asc()], "before", "cnt")
    totals = counts.groupBy("column").agg(F.sum("cnt").alias("n"))
    targets = totals.select("column", "n", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"),
                 F.floor(F.lit(p) * (F.col("n") - 1)).cast("long").alias("lo_rank"),
                 F.ceil(F.lit(p) * (F.col("n") - 1)).cast("long").alias("hi_rank"),
                 (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias("frac"))
        for p in probs
    ])).alias("t")).select("column", "t.*")
    ranks = targets.select("column", F.col("lo_rank").alias("rank")).unionByName(
        targets.select("column", F.col("hi_rank").alias("rank"))).distinct()
    at_rank = cum.join(F.broadcast(ranks), "column").filter(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("cnt"))
    ).select("column", "rank", "value")
    lo = at_rank.select("column", F.col("rank").alias("lo_rank"), F.col("value").alias("a"))
    hi = at_rank.select("column", F.col("rank").alias("hi_rank"), F.col("value").alias("b"))
    joined = targets.join(lo, ["column", "lo_rank"]).join(hi, ["column", "hi_rank"])
    a, b, t = F.col("a"), F.col("b"), F.col("frac")
    value = F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)
    return joined.select("column", "p", value.alias("value"))


def numeric_summary(df: DataFrame, columns: list[str], approximate: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles and max of its non-null values.

    Exact quartiles interpolate between order statistics; with ``approximate`` they come
    from ``percentile_approx`` (rank error at most n/accuracy) in the same single pass.
    """
    def v(c: str) -> Column:
        col = F.col(c).cast("double")
        return F.when(~F.isnan(col), col)

    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(v(c)).alias(f"n{i}"), F.avg(v(c)).alias(f"mean{i}"),
                 F.stddev_samp(v(c)).alias(f"std{i}"), F.min(v(c)).alias(f"min{i}"),
                 F.max(v(c)).alias(f"max{i}")]
        if approximate:
            aggs.append(F.percentile_approx(v(c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    stats = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        q = [F.col(f"q{i}")[j] for j in range(3)] if approximate else [F.lit(None)] * 3
        structs.append(F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").cast("double").alias("min"),
            q[0].cast("double").alias("q25"), q[1].cast("double").alias("q50"),
            q[2].cast("double").alias("q75"), F.col(f"max{i}").cast("double").alias("max")))
    summary = stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    if approximate:
        return summary
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(name)
          for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]])
    return (summary.drop("q25", "q50", "q75").join(F.broadcast(qs), "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def axis_histogram(df: DataFrame, axes: list[str] = AXES, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each axis over [min, max] (widened by ±0.5 when constant),
    empty bins included, with the axis' mean and sample std on every row."""
    stats = df.agg(*[e for a in axes for e in (
        F.min(a).alias(f"lo_{a}"), F.max(a).alias(f"hi_{a}"),
        F.avg(a).alias(f"mean_{a}"), F.stddev_samp(a).alias(f"std_{a}"))])
    per_axis = stats.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"),
                 F.when(F.col(f"lo_{a}") == F.col(f"hi_{a}"), F.col(f"lo_{a}") - 0.5)
                 .otherwise(F.col(f"lo_{a}")).alias("lo"),
                 F.when(F.col(f"lo_{a}") == F.col(f"hi_{a}"), F.col(f"hi_{a}") + 0.5)
                 .otherwise(F.col(f"hi_{a}")).alias("hi"),
                 F.col(f"mean_{a}").alias("mean"), F.col(f"std_{a}").alias("std"))
        for a in axes
    ])).alias("s")).select("s.*").filter(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / bins
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in axes
    ])).alias("p")).select("p.*").filter(F.col("v").isNotNull())
    binned = (values.join(F.broadcast(per_axis.select("axis", "lo", "hi")), "axis")
              .select("axis", F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo"))
                                                           / width).cast("int") + 1).alias("bin"))
              .groupBy("axis", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = per_axis.select("axis", "lo", "hi", "mean", "std",
                           F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["axis", "bin"], "left")
            .select("axis", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "mean", "std"))


# Above this many column pairs the correlation is taken in pair-long form: a wide aggregate
# of four functions per pair costs seconds of planning and code generation by itself.
WIDE_CORRELATION_PAIRS = 64


def _pearson(cov: Column, sa: Column, sb: Column, n: Column) -> Column:
    r = F.try_divide(cov, sa * sb)
    return F.when((n < 2) | (sa == 0) | (sb == 0), F.lit(None)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows where both are
    present, in one pass. NULL with fewer than two such rows or a constant column; the
    diagonal is exactly 1 when defined.

    With few columns the pass is one wide aggregate. With many, each row is exploded to one
    row per pair and aggregated by pair: the partial aggregate combines map-side, so the
    shuffle carries one row per pair and partition, and the plan stays small.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    if len(pairs) > WIDE_CORRELATION_PAIRS:
        per_pair = _pair_long_stats(df, pairs)
    else:
        per_pair = _pair_wide_stats(df, pairs)
    r = _pearson(F.col("cov"), F.col("sa"), F.col("sb"), F.col("n"))
    r = F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    both_ways = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a"), F.col("b"))))\
        .otherwise(F.array(F.struct(F.col("a"), F.col("b")),
                           F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return per_pair.select(F.explode(both_ways).alias("p"), r.cast("double").alias("r")) \
        .select("p.a", "p.b", "r")


def _pair_inputs(a: str, b: str) -> tuple[Column, Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    return F.when(both, F.col(a)).cast("double"), F.when(both, F.col(b)).cast("double")


def _pair_wide_stats(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(a, b, cov, sa, sb, n)`` per pair from one aggregate with four functions a pair."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = _pair_inputs(a, b)
        aggs += [F.covar_pop(xa, xb).alias(f"c{i}"), F.stddev_pop(xa).alias(f"sa{i}"),
                 F.stddev_pop(xb).alias(f"sb{i}"), F.count(xa).alias(f"n{i}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"c{i}").alias("cov"),
                     F.col(f"sa{i}").alias("sa"), F.col(f"sb{i}").alias("sb"),
                     F.col(f"n{i}").alias("n"))
            for i, (a, b) in enumerate(pairs)]
    return stats.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _pair_long_stats(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(a, b, cov, sa, sb, n)`` per pair from rows exploded to one row per pair. The pairs
    are column positions in one value array, so the plan holds one lambda, not one
    expression per pair."""
    columns = list(dict.fromkeys([c for pair in pairs for c in pair]))
    at = {c: i for i, c in enumerate(columns)}
    vals = F.array(*[F.col(c).cast("double") for c in columns])
    ia = F.array(*[F.lit(at[a]) for a, _ in pairs])
    ib = F.array(*[F.lit(at[b]) for _, b in pairs])

    def pair_values(k: Column) -> Column:
        x, y = vals[ia[k]], vals[ib[k]]
        both = x.isNotNull() & y.isNotNull()
        return F.struct(k.alias("pair"), F.when(both, x).alias("x"), F.when(both, y).alias("y"))

    long = df.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(len(pairs) - 1)),
                                           pair_values)).alias("v")).select("v.*")
    stats = long.groupBy("pair").agg(
        F.covar_pop("x", "y").alias("cov"), F.stddev_pop("x").alias("sa"),
        F.stddev_pop("y").alias("sb"), F.count("x").alias("n"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    return stats.select(names[F.col("pair")]["a"].alias("a"), names[F.col("pair")]["b"].alias("b"),
                        "cov", "sa", "sb", "n")


def distinct_counts(df: DataFrame, user: str = "user_id", label: str = "activity") -> DataFrame:
    """Distinct non-null users, and the sorted set of distinct labels with its size."""
    labels = df.select(label).distinct().agg(F.sort_array(F.collect_list(label)))
    return df.agg(F.count_distinct(user).alias("n_users")).withColumn(
        "labels", labels.scalar()).select(
        "n_users", F.size("labels").cast("int").alias("n_labels"), "labels")


def class_balance(labels: DataFrame, label: str = "label") -> DataFrame:
    """Count and share per class, with the imbalance ratio (max/min count), the Gini
    coefficient of the counts and whether the ratio is at most 3."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    ascending = Window.orderBy("n", label)
    ranked = counts.withColumn("i", F.row_number().over(ascending))
    k = F.count(F.lit(1)).over(everything)
    total = F.sum("n").over(everything)
    gini = ((2 * F.sum(F.col("i") * F.col("n")).over(everything) - (k + 1) * total)
            / (k * total))
    ratio = F.max("n").over(everything) / F.min("n").over(everything)
    return ranked.select(
        F.col(label).alias("label"), "n", (F.lit(100.0) * F.col("n") / total).alias("pct"),
        ratio.cast("double").alias("imbalance_ratio"), gini.cast("double").alias("gini"),
        (ratio <= 3).alias("is_balanced"))
