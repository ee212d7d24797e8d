"""Per-window features: statistical, quantile, energy, shape, peak, crossing, spectral and
cross-axis values, in long form (one row per window and signal) or wide form (one row per
window with ``<signal>_<feature>`` columns).

Windows come from ``strider.operators.windows``: a row array ``w`` of structs in position
order. ``strider.functions.statistics`` computes the features for a batch of windows at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.functions.statistics import window_statistics
from strider.schema import AXES, CROSS_FEATURES, FEATURE_SIGNALS, GRAVITY, SIGNAL_FEATURES

# Feature families of the per-signal long-form outputs.
BASIC = ["mean", "std", "var", "min", "max", "range"]
QUANTILES = ["median", "q25", "q75", "iqr"]
ENERGY = ["rms", "energy", "signal_power"]
SHAPE = ["skewness", "kurtosis"]
PEAKS = ["num_peaks", "peak_frequency", "avg_peak_height", "max_peak_height"]
CROSSINGS = ["zero_crossings", "zero_crossing_rate"]
SPECTRUM = ["dominant_freq", "dominant_freq_magnitude", "spectral_energy",
            "band_0_energy", "band_1_energy", "band_2_energy", "spectral_entropy"]

CustomFeature = Callable[[Column], Column]


def _values(signal: str) -> Column:
    """A window's values of one signal. Taken out by a transform, the array is built once; Spark would
    repeat a plain field access wherever the array is used, even for each element inside a function."""
    return F.transform("w", lambda row: row[signal])


def _with_magnitude(windows: DataFrame, signals: list[str]) -> list[str]:
    """``signals``, the axes, and the magnitude if the windows' rows carry it; else it is derived."""
    present = windows.schema["w"].dataType.elementType.fieldNames()
    return list(dict.fromkeys([*signals, *AXES, *(["acc_magnitude"] if "acc_magnitude" in present else [])]))


def signal_features_long(windows: DataFrame, keys: list[str], features: list[str],
                         signals: list[str] = FEATURE_SIGNALS, window_size: int = 25,
                         fs: float = 25.0) -> DataFrame:
    """One row per window and signal with the named per-signal features."""
    exploded = windows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), _values(s).alias("values")) for s in signals
    ])).alias("sig")).select(*keys, "sig.signal", "sig.values")
    found = window_statistics({"values": F.col("values")}, {"values": ""}, features, [], window_size, fs, GRAVITY)
    return exploded.select(*keys, "signal", found.alias("f")).select(*keys, "signal", "f.*")


def window_cross_features(windows: DataFrame, keys: list[str],
                          features: list[str] = CROSS_FEATURES,
                          gravity: float = GRAVITY) -> DataFrame:
    """One row per window with the cross-axis features: axis-pair correlations, magnitude
    mean, spread and range, and tilt of the mean vertical reading."""
    arrays = {s: _values(s) for s in _with_magnitude(windows, [])}
    found = window_statistics(arrays, {}, [], features, 0, 0.0, gravity)
    return windows.select(*keys, found.alias("f")).select(*keys, "f.*")


def window_features_wide(windows: DataFrame, keys: list[str], keep: list[str] | None = None,
                         signals: list[str] = FEATURE_SIGNALS, window_size: int = 25,
                         fs: float = 25.0, gravity: float = GRAVITY,
                         custom: dict[str, CustomFeature] | None = None) -> DataFrame:
    """One row per window: ``keep`` columns, then ``<signal>_<feature>`` for the 28 features
    of each signal, then the 7 cross-axis features (147 with the default signals), then one
    ``<signal>_<name>`` column per signal for each custom aggregate in ``custom``.

    A custom aggregate maps a window's value array (in position order) to one value, for
    example ``lambda a: F.array_max(a) - F.array_min(a)`` or a ``pandas_udf``.
    """
    keep = keep or []
    present = windows.schema["w"].dataType.elementType.fieldNames()
    signals = [s for s in signals if s in present]
    arrays = {s: f"__arr_{s}" for s in _with_magnitude(windows, signals)}
    base = windows.select(*keys, *keep, *[_values(s).alias(a) for s, a in arrays.items()])
    found = window_statistics({s: F.col(a) for s, a in arrays.items()}, {s: f"{s}_" for s in signals},
                              SIGNAL_FEATURES, CROSS_FEATURES, window_size, fs, gravity)
    extra = [fn(F.col(arrays[s])).alias(f"{s}_{name}") for name, fn in (custom or {}).items() for s in signals]
    return base.withColumn("__found", found).select(*keys, *keep, "__found.*", *extra)
