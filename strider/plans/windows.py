"""Jobs that cut the cleaned readings into windows and describe each window.

Windows are taken per recording: its cleaned readings in time order (missing times last,
then by sample_id), 25 readings per window, a new window every 12 readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.functions import arrays as A
from strider.operators import features as FT
from strider.operators import profile as P
from strider.operators import windows as W
from strider.operators.resample import resample
from strider.plans.samples import cleaned_samples
from strider.schema import FEATURE_SIGNALS
from strider.session import run_folder
from strider.sources.stores import load_features, save_features
from strider.sources.tables import read_table

KEYS = ["recording_id", "window_id"]
WINDOW_SIZE = 25
OVERLAP = 0.5
SAMPLING_HZ = 25.0
AUDIT_CONFIGS = [(5, 0.0), (5, 0.5), (10, 0.0), (10, 0.3), (25, 0.5)]


def recording_windows(spark: SparkSession, tables_dir: str, values: list[str] | None = None,
                      cleaned: DataFrame | None = None) -> DataFrame:
    """Whole 25-reading windows of every recording, with their rows in time order. ``cleaned``
    may give the cleaned readings if they are at hand."""
    values = values if values is not None else ["activity", *FEATURE_SIGNALS]
    if cleaned is None:
        cleaned = cleaned_samples(spark, tables_dir, ["recording_id", "timestamp", "activity"])
    return W.sliding_windows(cleaned, ["recording_id"], values, WINDOW_SIZE, OVERLAP)


def time_order_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_samples(spark, tables_dir, ["recording_id", "timestamp"]).select(
        "sample_id", "recording_id", "timestamp")
    return W.time_order(cleaned, ["recording_id"]).select(
        "sample_id", "recording_id", "timestamp", "rn")


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = recording_windows(spark, tables_dir, [])
    return w.select(*KEYS, *[c.alias(k) for k, c in W.window_bounds(w).items()], "n")


def window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = W.label_windows(recording_windows(spark, tables_dir, ["activity"]))
    return w.select(*KEYS, "label", "top_count", "purity")


def resample_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording's cleaned readings at 25 Hz, whatever rate its device had."""
    return resample(cleaned_samples(spark, tables_dir, ["recording_id", "timestamp", "activity"]), SAMPLING_HZ)


def _signal_family(features: list[str]):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        w = recording_windows(spark, tables_dir, FEATURE_SIGNALS)
        return FT.signal_features_long(w, KEYS, features, FEATURE_SIGNALS, WINDOW_SIZE,
                                       SAMPLING_HZ)
    return job


def window_basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.BASIC)(spark, tables_dir)


def window_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.QUANTILES)(spark, tables_dir)


def window_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.ENERGY)(spark, tables_dir)


def window_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.SHAPE)(spark, tables_dir)


def window_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.PEAKS)(spark, tables_dir)


def window_zero_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal_family(FT.CROSSINGS)(spark, tables_dir)


def window_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = ["dominant_freq", "dominant_freq_magnitude", "spectral_energy",
                "band_0_energy", "band_1_energy", "band_2_energy", "spectral_entropy"]
    return _signal_family(features)(spark, tables_dir)


def _cross(features: list[str]):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        w = recording_windows(spark, tables_dir, ["acc_x", "acc_y", "acc_z", "acc_magnitude"])
        return FT.window_cross_features(w, KEYS, features)
    return job


def window_axis_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross(["acc_xy_correlation", "acc_xz_correlation",
                   "acc_yz_correlation"])(spark, tables_dir)


def window_vector_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross(["svm_mean", "svm_std", "svm_range"])(spark, tables_dir)


def window_tilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross(["avg_tilt_angle"])(spark, tables_dir)


def window_feature_table(spark: SparkSession, tables_dir: str,
                         custom: dict[str, FT.CustomFeature] | None = None,
                         cleaned: DataFrame | None = None, times: list[str] | None = None) -> DataFrame:
    """One row per recording window: keys, the ``times`` asked for (see ``window_bounds``), 147
    features, then the window's activity."""
    w, times = W.label_windows(recording_windows(spark, tables_dir, cleaned=cleaned)), times or []
    bounds = W.window_bounds(w)
    wide = FT.window_features_wide(w.withColumns({k: bounds[k] for k in times}) if times else w,
                                   KEYS, [*times, "label"], FEATURE_SIGNALS, WINDOW_SIZE,
                                   SAMPLING_HZ, custom=custom)
    return wide.withColumnRenamed("label", "activity").select(
        *[c for c in wide.columns if c != "label"], "activity")


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_feature_table(spark, tables_dir)


def mean_abs_deviation(values: Column) -> Column:
    """Mean absolute deviation of a window's values from their mean."""
    return A.using(A.array_mean(values), lambda m: A.array_mean(F.transform(values, lambda v: F.abs(v - m))))


def signal_to_noise(values: Column) -> Column:
    """Mean over population standard deviation; 0 for a constant window."""
    def ratio(m: Column) -> Column:
        sd = F.sqrt(A.central_moment(values, m, 2))
        return F.when(sd > 0, m / sd).otherwise(F.lit(0.0))
    return A.using(A.array_mean(values), ratio)


EXAMPLE_CUSTOM_FEATURES = {"mad": mean_abs_deviation, "snr": signal_to_noise}


def custom_window_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window feature table with two user aggregates added per signal: mean absolute
    deviation and signal-to-noise ratio."""
    return window_feature_table(spark, tables_dir, EXAMPLE_CUSTOM_FEATURES)


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the window feature table with the label last, then load it back with its
    label check."""
    path = run_folder(spark, "window-features") + "/features"
    save_features(window_feature_table(spark, tables_dir), path)
    return load_features(spark, path)


def user_window_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = W.label_windows(recording_windows(spark, tables_dir, ["activity", "acc_magnitude"]))
    mag = F.col("w")["acc_magnitude"]
    stats = w.select(*KEYS, "label", mag.alias("m")).withColumn("mean", A.array_mean("m"))
    stats = stats.select(
        *KEYS, "label", F.col("mean").alias("magnitude_mean"),
        F.sqrt(A.central_moment(F.col("m"), F.col("mean"), 2)).alias("magnitude_std"),
        F.sqrt(A.sum_of_squares(F.col("m")) / F.size("m")).alias("magnitude_rms"))
    users = read_table(spark, tables_dir, "recordings").select("recording_id", "user_id")
    return stats.join(users, "recording_id", "left").select(
        "user_id", *KEYS, "label", "magnitude_mean", "magnitude_std", "magnitude_rms")


def global_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaned table as one series, cut into 25-reading windows."""
    cleaned = cleaned_samples(spark, tables_dir, ["timestamp", "activity"]).select(
        "sample_id", "timestamp", "activity", "acc_x", "acc_y", "acc_z")
    indexed = W.time_order(cleaned, [])
    w = W.assign_windows(indexed, [], ["sample_id", "activity", "acc_x", "acc_y", "acc_z"],
                         WINDOW_SIZE, W.step_size(WINDOW_SIZE, OVERLAP))
    w = W.label_windows(w)
    return w.select(
        "window_id", F.col("w")[0]["sample_id"].alias("first_sample_id"), "label",
        *[A.array_mean(F.col("w")[a]).alias(f"mean_{a[-1]}") for a in ["acc_x", "acc_y", "acc_z"]])


def adaptive_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = cleaned_samples(spark, tables_dir, ["recording_id"]).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return W.adaptive_window_counts(sizes, ["recording_id"], WINDOW_SIZE, OVERLAP)


def window_purity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_samples(spark, tables_dir, ["recording_id", "timestamp", "activity"]).select(
        "sample_id", "recording_id", "timestamp", "activity")
    indexed = W.time_order(cleaned, ["recording_id"])
    return W.purity_audit(indexed, ["recording_id"], AUDIT_CONFIGS)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_balance(window_labels(spark, tables_dir))
