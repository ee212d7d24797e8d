"""Column names, declared types and fixed constants of the sample and feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Standard gravity in m/s², the unit of every acceleration column.
GRAVITY = 9.8

AXES = ["acc_x", "acc_y", "acc_z"]

# Columns added by cleaning.
DERIVED = ["acc_magnitude", "acc_z_no_gravity", "acc_total_no_gravity"]

# Signals that get per-window features: the three axes and two magnitudes. acc_z_no_gravity
# is only a shifted acc_z and is left out.
FEATURE_SIGNALS = ["acc_x", "acc_y", "acc_z", "acc_magnitude", "acc_total_no_gravity"]

# Per-signal feature suffixes, in output order (28 per signal).
SIGNAL_FEATURES = [
    "mean", "std", "var", "min", "max", "range", "median", "q25", "q75", "iqr", "rms",
    "skewness", "kurtosis", "energy", "signal_power", "num_peaks", "peak_frequency",
    "avg_peak_height", "max_peak_height", "zero_crossings", "zero_crossing_rate",
    "dominant_freq", "dominant_freq_magnitude", "spectral_energy", "spectral_entropy",
    "band_0_energy", "band_1_energy", "band_2_energy",
]

# Window-level features over the axes jointly (7).
CROSS_FEATURES = [
    "acc_xy_correlation", "acc_xz_correlation", "acc_yz_correlation",
    "svm_mean", "svm_std", "svm_range", "avg_tilt_angle",
]

# Spectral bands in Hz, lower edge inclusive, upper edge exclusive; the last ends at fs/2.
BAND_EDGES = [0.0, 1.0, 5.0]

MOTION_SAMPLE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("acc_x", T.DoubleType()),
    T.StructField("acc_y", T.DoubleType()),
    T.StructField("acc_z", T.DoubleType()),
    T.StructField("activity", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SAMPLE_COLUMNS = [f.name for f in MOTION_SAMPLE_SCHEMA.fields]

# Label given to readings whose activity is missing.
UNKNOWN_LABEL = "unknown"


def feature_names(signals: list[str] | None = None) -> list[str]:
    """The 147 feature column names in output order."""
    signals = FEATURE_SIGNALS if signals is None else signals
    return [f"{s}_{f}" for s in signals for f in SIGNAL_FEATURES] + CROSS_FEATURES
