"""The pre-windowed benchmark set: its feature dictionary, assembled windows, long-form
feature values, raw inertial signals, and conversion to sample rows.

The benchmark is stored as tables: ``har_windows`` (one row per window with a feature
array), ``har_feature_names`` (the feature dictionary), ``activity_codes`` (the label
dictionary) and ``har_signals`` (128 raw readings per window and signal). The two
dictionaries are fixed in size, so joining them by broadcast is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.functions import arrays as A
from strider.functions.spectrum import spectrum_features
from strider.operators.ordering import index_within
from strider.sources.tables import read_table

# Sampling facts of the benchmark recordings: 50 Hz, windows of 2.56 s (128 readings).
SAMPLING_RATE = 50.0
WINDOW_SECONDS = 2.56


def read_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "har_windows")


def read_feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "har_feature_names")


def read_activity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_codes")


def read_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "har_signals")


def dictionary_scan(names: DataFrame) -> DataFrame:
    """Feature dictionary with a unique ``column_name``: the name itself at its first
    (lowest-index) occurrence, ``name_<index>`` for later repeats."""
    first = Window.partitionBy("name").orderBy("feature_index")
    return names.select(
        F.col("feature_index").cast("int"), "name",
        F.when(F.row_number().over(first) == 1, F.col("name"))
        .otherwise(F.concat(F.col("name"), F.lit("_"), F.col("feature_index").cast("string")))
        .alias("column_name"))


def assemble(windows: DataFrame, codes: DataFrame, names: DataFrame) -> DataFrame:
    """Windows with decoded activity label (NULL for unknown or missing codes), feature
    count, validity against the dictionary size and the fixed sampling facts."""
    n_names = names.select(F.count(F.lit(1))).scalar()
    labels = F.broadcast(codes.select(F.col("activity_id"), F.col("label").alias("activity")))
    n = F.size("features")
    return windows.join(labels, "activity_id", "left").select(
        "window_row", "dataset_split", "line_no", "subject", "activity",
        n.cast("int").alias("n_features"), (n == n_names).alias("valid"),
        F.lit(SAMPLING_RATE).alias("sampling_rate"),
        F.lit(WINDOW_SECONDS).alias("window_size_seconds"),
        "features")


def feature_matrix(windows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per window and feature position (1-based), named from the dictionary."""
    long = windows.select("window_row", F.posexplode("features").alias("pos", "value"))
    names = F.broadcast(dictionary.select("feature_index", "column_name"))
    return long.select("window_row", (F.col("pos") + 1).cast("int").alias("feature_index"),
                       "value").join(names, "feature_index", "left").select(
        "window_row", "feature_index", "column_name", "value")


def signal_stats(signals: DataFrame) -> DataFrame:
    """Mean, sample standard deviation (NULL below two readings) and maximum of each raw
    signal row."""
    s = F.col("samples")
    with_mean = signals.select("window_row", "signal", s.alias("s"),
                               A.array_mean(s).alias("mean"))
    n = F.size("s")
    m2 = A.central_moment(F.col("s"), F.col("mean"), 2)
    return with_mean.select(
        "window_row", "signal", "mean",
        F.when(n >= 2, F.sqrt(m2 * n / (n - 1))).alias("std"),
        F.array_max("s").alias("max"))


def signal_features(signals: DataFrame, fs: float = SAMPLING_RATE) -> DataFrame:
    """Mean, population std, RMS, zero crossings, dominant frequency and spectral energy of
    each raw signal row at its true sampling rate."""
    base = signals.select("window_row", "signal", F.col("samples").alias("s"))
    base = base.withColumn("mean", A.array_mean(F.col("s")))
    staged = base.select(
        "window_row", "signal", "mean",
        F.sqrt(A.central_moment(F.col("s"), F.col("mean"), 2)).alias("std"),
        F.sqrt(A.sum_of_squares(F.col("s")) / F.size("s")).alias("rms"),
        A.zero_crossings(F.col("s"), F.col("mean")).alias("zero_crossings"),
        spectrum_features(F.col("s"), fs).alias("spec"))
    return staged.select("window_row", "signal", "mean", "std", "rms", "zero_crossings",
                         F.col("spec.dominant_freq").alias("dominant_freq"),
                         F.col("spec.spectral_energy").alias("spectral_energy"))


def axis_feature_indices(dictionary: DataFrame) -> dict[str, int | None]:
    """For each axis, the smallest feature index whose name contains ``acc`` and ends with
    ``_x`` / ``_y`` / ``_z`` (case-sensitive). Three dictionary lookups: metadata."""
    row = dictionary.agg(*[
        F.min(F.when(F.col("name").contains("acc") & F.col("name").endswith(f"_{a}"),
                     F.col("feature_index"))).alias(a)
        for a in ["x", "y", "z"]]).first()
    return {a: row[a] for a in ["x", "y", "z"]}


def to_samples(assembled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Benchmark windows as sample rows: user, activity, split, a time from the row's
    position (train first, then test, each by line number) at 50 Hz, and three
    acceleration columns taken from the first matching feature of each axis."""
    idx = axis_feature_indices(dictionary)
    missing = [a for a, i in idx.items() if i is None]
    if missing:
        raise ValueError(f"no acceleration feature for axis {', '.join(missing)}")
    split_rank = (F.when(F.col("dataset_split") == "train", 0)
                  .when(F.col("dataset_split") == "test", 1).otherwise(2))
    rows = assembled.select(
        "dataset_split", "line_no", split_rank.alias("split_rank"),
        *[F.get("features", F.lit(int(idx[a]) - 1)).alias(f"acc_{a}") for a in "xyz"],
        "activity", F.col("subject").alias("user_id"))
    indexed = index_within(rows, [], [F.col("split_rank").asc(), F.col("line_no").asc(),
                                      F.col("dataset_split").asc()], "position")
    return indexed.select(
        "dataset_split", "line_no", (F.col("position") / SAMPLING_RATE).alias("timestamp"),
        "acc_x", "acc_y", "acc_z", "activity", "user_id")
