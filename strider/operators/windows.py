"""Row-count sliding windows over time-ordered series, their labels, and the window-count
rules used when data are short.

Window ``i`` of a series holds the rows at positions ``[i·S, i·S + W)``; only whole windows
exist, so a series of N rows has ``(N − W)//S + 1`` of them. Every row is sent to the (at
most ``ceil(W/S)``) windows that contain it, and one aggregate keyed by ``(keys, window_id)``
gathers each window's values in position order. The exchange is keyed by window, so a long
series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.operators.ordering import index_within
from strider.schema import UNKNOWN_LABEL


def step_size(window_size: int, overlap: float) -> int:
    """Step between window starts: ``max(1, int(W·(1 − overlap)))``."""
    if not 0.0 <= overlap < 1.0:
        raise ValueError("overlap must lie in [0, 1)")
    if window_size < 1:
        raise ValueError("window_size must be at least 1")
    return max(1, int(window_size * (1 - overlap)))


def time_order(df: DataFrame, keys: list[str], time_col: str = "timestamp",
               tiebreak: str = "sample_id", out: str = "rn") -> DataFrame:
    """Number each group's rows from 0 by time, missing times last, then by ``tiebreak``."""
    order = [F.col(time_col).asc_nulls_last(), F.col(tiebreak).asc()]
    return index_within(df, keys, order, out)


def window_ids(rn: Column, window_size: int | Column, step: int | Column) -> Column:
    """Ids of the windows that contain position ``rn``: from ``ceil((rn − W + 1)/S)``
    (at least 0) to ``floor(rn/S)``; empty when that range is empty."""
    w = F.lit(window_size) if isinstance(window_size, int) else window_size
    s = F.lit(step) if isinstance(step, int) else step
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((rn - w + 1) / s).cast("long"))
    hi = F.floor(rn / s).cast("long")
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def assign_windows(indexed: DataFrame, keys: list[str], values: list[str],
                   window_size: int | Column, step: int | Column, rn: str = "rn",
                   extra_keys: list[str] | None = None) -> DataFrame:
    """Gather whole windows from position-numbered rows.

    Output: ``keys``, ``window_id``, ``n`` and ``w``, the window's rows as an array of
    structs ``(rn, *values)`` in position order. ``window_size`` and ``step`` may be
    columns of ``indexed``, with ``extra_keys`` naming them, so one pass can cut several
    configurations.
    """
    extra_keys = extra_keys or []
    exploded = indexed.select(
        *keys, *extra_keys,
        F.explode(window_ids(F.col(rn), window_size, step)).alias("window_id"),
        F.struct(F.col(rn).alias("rn"), *[F.col(v) for v in values]).alias("row"),
    )
    size = F.lit(window_size) if isinstance(window_size, int) else F.col(extra_keys[0])
    return (exploded.groupBy(*keys, *extra_keys, "window_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n"),
                 F.sort_array(F.collect_list("row")).alias("w"))
            .filter(F.col("n") == size))


def sliding_windows(samples: DataFrame, keys: list[str], values: list[str],
                    window_size: int = 25, overlap: float = 0.5,
                    time_col: str = "timestamp", tiebreak: str = "sample_id") -> DataFrame:
    """Order each series by time and cut it into whole windows (see ``assign_windows``)."""
    s = step_size(window_size, overlap)
    needed = list(dict.fromkeys([*keys, time_col, tiebreak, *values]))
    base = samples.select(*needed)
    for k in keys:
        base = base.filter(F.col(k).isNotNull())
    indexed = time_order(base, keys, time_col, tiebreak)
    return assign_windows(indexed, keys, list(dict.fromkeys([tiebreak, time_col, *values])),
                          window_size, s)


def window_bounds(windows: DataFrame) -> dict[str, Column]:
    """First reading, first and last time of each window from its row array ``w``."""
    return {
        "first_sample_id": F.col("w")[0]["sample_id"],
        "start_ts": F.col("w")[0]["timestamp"],
        "end_ts": F.element_at(F.col("w"), -1)["timestamp"],
    }


def majority_label(labels: Column) -> tuple[Column, Column]:
    """Most frequent value of an ordered label array and its count; ties go to the value
    whose first occurrence comes first. Labels compare exactly; NULL matches NULL. Each distinct
    label is counted once."""
    best = F.array_max(F.transform(F.array_distinct(labels), lambda label, i: F.struct(
        F.size(F.filter(labels, lambda m: m.eqNullSafe(label))).alias("c"), (-i).alias("earlier"),
        label.alias("label"))))
    return best["label"], best["c"]


def label_windows(windows: DataFrame, label: str = "activity") -> DataFrame:
    """Add ``label``, ``top_count`` and ``purity`` (``top_count / n``) to windows whose row
    array carries the label; windows without one are labelled ``'unknown'``."""
    row_fields = windows.schema["w"].dataType.elementType.fieldNames()
    if label not in row_fields:
        return windows.withColumns({"label": F.lit(UNKNOWN_LABEL),
                                    "top_count": F.col("n"),
                                    "purity": F.lit(1.0)})
    lab, cnt = majority_label(F.col("w")[label])
    return (windows.withColumn("_maj", F.struct(lab.alias("label"), cnt.alias("top_count")))
            .withColumns({"label": F.col("_maj.label"),
                          "top_count": F.col("_maj.top_count").cast("int")})
            .withColumn("purity", F.col("top_count") / F.col("n"))
            .drop("_maj"))


def expected_windows(n_rows: Column, window_size: Column, step: Column) -> Column:
    """Number of whole windows in a series: ``(N − W)//S + 1`` when N ≥ W, else 0."""
    return F.when(n_rows >= window_size,
                  F.floor((n_rows - window_size) / step) + 1).otherwise(F.lit(0)).cast("long")


def adaptive_window_counts(series_sizes: DataFrame, keys: list[str], window_size: int = 25,
                           overlap: float = 0.5, n_col: str = "n_rows") -> DataFrame:
    """Window size, step and count per series when the short-data rules are on.

    ``series_sizes`` holds one row per series with its row count. If the whole table has
    fewer rows than W, W becomes ``max(5, T//2)`` and the step is recomputed. A series with
    fewer than 20 windows and a step above 1 uses step 1 when that gives strictly more. If
    then no series has a window and W > 10, every series is redone with W = 10 and step 5.
    Each series is decided on its own.
    """
    base_step = step_size(window_size, overlap)
    total = series_sizes.select(F.sum(n_col)).scalar()
    shrunk_w = F.greatest(F.lit(5), F.floor(total / 2)).cast("int")
    w = F.when(total < window_size, shrunk_w).otherwise(F.lit(window_size))
    s = F.when(total < window_size,
               F.greatest(F.lit(1), F.floor(shrunk_w * (1 - overlap))).cast("int")
               ).otherwise(F.lit(base_step))

    def densify(df: DataFrame) -> DataFrame:
        base = expected_windows(F.col(n_col), F.col("window_size"), F.col("step"))
        dense = expected_windows(F.col(n_col), F.col("window_size"), F.lit(1))
        use_dense = (base < 20) & (F.col("step") > 1) & (dense > base)
        return df.withColumns({
            "step": F.when(use_dense, F.lit(1)).otherwise(F.col("step")).cast("int"),
            "windows": F.when(use_dense, dense).otherwise(base),
        })

    first = densify(series_sizes.withColumns({"window_size": w.cast("int"),
                                              "step": s.cast("int")}))
    any_window = first.select(F.max("windows")).scalar()
    retry = (F.coalesce(any_window, F.lit(0)) == 0) & (F.col("window_size") > 10)
    second = densify(first.withColumns({
        "window_size": F.when(retry, F.lit(10)).otherwise(F.col("window_size")).cast("int"),
        "step": F.when(retry, F.lit(5)).otherwise(F.col("step")).cast("int"),
    }))
    return second.select(*keys, F.col(n_col).cast("long").alias(n_col),
                         "window_size", "step", "windows")


def purity_audit(indexed: DataFrame, keys: list[str], configs: list[tuple[int, float]],
                 label: str = "activity", rn: str = "rn", threshold: float = 0.7) -> DataFrame:
    """Per window configuration: windows, pure and impure counts.

    A window is impure when it holds two or more distinct labels and its top label count is
    below ``max(1, int(threshold·W))``. All configurations are cut in one pass: the
    configuration table is a handful of literal rows attached to every reading.
    """
    cfg = F.explode(F.array(*[
        F.struct(F.lit(w).alias("window_size"), F.lit(float(o)).alias("overlap"),
                 F.lit(step_size(w, o)).alias("step"),
                 F.lit(max(1, int(threshold * w))).alias("min_top"))
        for w, o in configs
    ]))
    rows = indexed.select(*keys, rn, label, cfg.alias("cfg")).select(
        *keys, rn, label, "cfg.*")
    windows = assign_windows(rows, keys, [label], F.col("window_size"), F.col("step"), rn,
                             extra_keys=["window_size", "overlap", "step", "min_top"])
    labelled = label_windows(windows, label)
    distinct = F.size(F.array_distinct(F.col("w")[label]))
    flagged = labelled.withColumn(
        "impure", (distinct >= 2) & (F.col("top_count") < F.col("min_top")))
    return (flagged.groupBy("window_size", "overlap", "step")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if("impure").alias("impure"))
            .withColumn("pure", F.col("windows") - F.col("impure"))
            .select(F.col("window_size").cast("int"), F.col("overlap").cast("double"),
                    F.col("step").cast("int"), "windows", "pure", "impure"))
