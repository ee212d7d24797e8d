"""The benchmark as it is published: separate text files of numbers for subjects, activities,
features and each raw signal, in which line n speaks of the same window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.functions import arrays as A
from strider.session import materialize
from strider.sources.lines import numbered_lines

SIGNALS = [f"{kind}_{axis}" for kind in ("body_acc", "total_acc", "body_gyro") for axis in "xyz"]
FILES = ["subject", "activity", "features", *SIGNALS]


class UnevenFiles(ValueError):
    """Files of one split differ in their number of lines, or one is missing."""


def _statistics(values: Column, name: str) -> list[Column]:
    """Mean, sample standard deviation and largest of the numbers there are."""
    n, mean = F.size(values), A.array_mean(values)
    spread = F.sqrt(A.central_moment(values, mean, 2) * n / (n - 1))
    return [F.when(n > 0, mean).alias(f"{name}_mean"), F.when(n > 1, spread).alias(f"{name}_std"),
            F.array_max(values).alias(f"{name}_max")]


def import_benchmark(spark: SparkSession, root: str, codes: DataFrame) -> DataFrame:
    """One row for each line of every split: dataset_split, line, subject, activity, features, and
    mean, std and max of each signal.

    A split is a folder below ``root`` that holds ``<name>.txt`` for each name in ``FILES``, with
    numbers between blanks. ``NaN`` is a missing number, which statistics pass over. ``codes`` gives
    each activity_id its label; an unknown one has none. Files of a split with different numbers of
    lines are an error, for then nothing says which lines belong together.
    """
    place = F.split("path", "/")
    lines = materialize(numbered_lines(spark, root).select(
        F.element_at(place, -2).alias("dataset_split"),
        F.regexp_replace(F.element_at(place, -1), r"\.txt$", "").alias("name"), "line",
        F.transform(F.filter(F.split("value", r"\s+"), lambda v: v != ""),
                    lambda v: F.nullif(v.try_cast("double"), F.lit(float("nan")))).alias("numbers")), "benchmark-lines")
    # A row per file: as many as the benchmark has files.
    counts: dict[str, dict[str, int]] = {}
    for r in lines.groupBy("dataset_split", "name").count().collect():
        counts.setdefault(r.dataset_split, {})[r.name] = r["count"]
    for split, found in counts.items():
        if len({found.get(name, 0) for name in FILES}) > 1:
            raise UnevenFiles(f"{split}: lines per file " + ", ".join(f"{n} {found.get(n, 0)}" for n in FILES))
    wide = lines.groupBy("dataset_split", "line").agg(*[
        F.first(F.when(F.col("name") == name, F.col("numbers")), ignorenulls=True).alias(name) for name in FILES])
    whole = wide.select("dataset_split", "line", F.get("subject", F.lit(0)).cast("long").alias("subject"),
                        F.get("activity", F.lit(0)).cast("int").alias("activity_id"), "features",
                        *[F.filter(s, lambda v: v.isNotNull()).alias(s) for s in SIGNALS])
    labels = F.broadcast(codes.select("activity_id", F.col("label").alias("activity")))
    return whole.join(labels, "activity_id", "left").select(
        "dataset_split", "line", "subject", "activity", "features",
        *[c for s in SIGNALS for c in _statistics(F.col(s), s)])
