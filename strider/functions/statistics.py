"""Features of window arrays, computed for a whole Arrow batch of windows at once.

A batch is laid out with a row per place in the window, so that every NumPy call works on all
windows side by side. Sums add up a window's values in their order: a window's features are the same
to the last bit, whatever batch it comes in. Windows of other lengths are handled length by length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strider.functions.spectrum import SPECTRUM_FIELDS, spectrum_of_matrix
from strider.schema import AXES

COUNTS = {"num_peaks", "zero_crossings"}  # whole numbers; all other features are doubles
Found = dict[str, np.ndarray]


def _total(values: np.ndarray) -> np.ndarray:
    total = np.zeros(values.shape[1])
    for value in values:
        total += value
    return total


def _quantile(ordered: np.ndarray, p: float) -> np.ndarray:
    """Linearly interpolated ``p``-quantile of ascending values, at position ``p·(n − 1)``."""
    at = p * (len(ordered) - 1)
    low, high, part = ordered[int(np.floor(at))], ordered[int(np.ceil(at))], at - np.floor(at)
    return high - (high - low) * (1 - part) if part >= 0.5 else low + (high - low) * part


def _peaks(v: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, sum and largest of the heights of local peaks at or above the mean. A flat top counts
    once; a stretch that touches either end never counts."""
    count, total, top = np.zeros(v.shape[1], np.int64), np.zeros(v.shape[1]), np.full(v.shape[1], -np.inf)
    rising = np.zeros(v.shape[1], bool)
    for before, value in zip(v[:-1], v[1:]):
        falls = value < before
        peak = falls & rising & (before >= mean)
        count += peak
        total += np.where(peak, before, 0.0)
        top = np.where(peak & (before > top), before, top)
        rising = (value > before) | (rising & ~falls)
    return count, total, top


def signal_statistics(v: np.ndarray, features: list[str], window_size: int, fs: float) -> Found:
    """The named features of each column of ``v``; a missing value is NaN."""
    n, wanted, out = len(v), set(features), {}
    mean = out["mean"] = _total(v) / n
    if wanted & {"std", "var", "skewness", "kurtosis"}:
        d = v - mean
        m2 = out["var"] = _total(d * d) / n
        out["std"] = np.sqrt(m2)
        # Both are 0 for a constant window.
        out["skewness"] = np.where(m2 <= 0, 0.0, _total(d * d * d) / n / m2 ** 1.5)
        out["kurtosis"] = np.where(m2 <= 0, 0.0, _total(d * d * d * d) / n / (m2 * m2) - 3.0)
    if wanted & {"min", "max", "range", "median", "q25", "q75", "iqr"}:
        ordered = np.sort(v, axis=0)
        out |= {"min": ordered[0], "max": ordered[-1], "range": ordered[-1] - ordered[0]}
        out |= {name: _quantile(ordered, p) for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75))}
        out["iqr"] = out["q75"] - out["q25"]
    if wanted & {"rms", "energy", "signal_power"}:
        out["energy"] = _total(v * v)
        out["signal_power"] = out["energy"] / n
        out["rms"] = np.sqrt(out["signal_power"])
    if wanted & {"num_peaks", "peak_frequency", "avg_peak_height", "max_peak_height"}:
        count, total, top = _peaks(v, mean)
        out |= {"num_peaks": count, "peak_frequency": count / (window_size / fs),
                "avg_peak_height": np.where(count > 0, total / np.maximum(count, 1), 0.0),
                "max_peak_height": np.where(count > 0, top, 0.0)}
    if wanted & {"zero_crossings", "zero_crossing_rate"}:
        below = v < mean  # a value equal to the mean counts as not below it
        out["zero_crossings"] = (below[1:] != below[:-1]).sum(axis=0)
        out["zero_crossing_rate"] = out["zero_crossings"] / n
    if wanted & set(SPECTRUM_FIELDS):
        out |= dict(zip(SPECTRUM_FIELDS, spectrum_of_matrix(np.ascontiguousarray(v.T), fs).T))
    return {f: out[f] for f in features}


def cross_statistics(x: np.ndarray, y: np.ndarray, z: np.ndarray, magnitude: np.ndarray | None,
                     gravity: float) -> Found:
    """Correlation of each pair of axes, 0 if an axis hardly moves; mean, spread and range of the
    magnitude; and the tilt of the mean vertical reading in degrees."""
    n, out = len(x), {}
    size = np.sqrt(x * x + y * y + z * z) if magnitude is None else magnitude
    means = {k: _total(v) / n for k, v in (("x", x), ("y", y), ("z", z), ("m", size))}
    off = {k: v - means[k] for k, v in (("x", x), ("y", y), ("z", z), ("m", size))}
    m2 = {k: _total(d * d) / n for k, d in off.items()}
    moving = np.full(x.shape[1], n > 1)
    for k in "xyz":
        moving &= ~(np.sqrt(m2[k] * n / max(n - 1, 1)) < 1e-8)
    for a, b in ("xy", "xz", "yz"):
        r = _total(off[a] * off[b]) / n / (np.sqrt(m2[a]) * np.sqrt(m2[b]))
        out[f"acc_{a}{b}_correlation"] = np.where(moving, np.fmax(-1.0, np.fmin(1.0, r)), 0.0)
    tilt = np.degrees(np.arccos(np.fmax(-1.0, np.fmin(1.0, means["z"] / gravity))))
    return out | {"svm_mean": means["m"], "svm_std": np.sqrt(m2["m"]),
                  "svm_range": size.max(axis=0) - size.min(axis=0), "avg_tilt_angle": tilt}


def _over_windows(arrays: dict[str, Column], names: list[str], find: Callable[[dict], Found]) -> Column:
    """A struct of the features ``names`` that ``find`` returns for the windows' values by signal."""
    kinds = ", ".join(f"`{k}` {'long' if k.endswith(tuple(COUNTS)) else 'double'}" for k in names)

    signals = list(arrays)

    @F.arrow_udf(kinds)
    def features(*columns: pa.Array) -> pa.Array:
        lengths = columns[0].value_lengths().to_numpy(zero_copy_only=False)
        values = [c.flatten().to_numpy(zero_copy_only=False) for c in columns]
        starts = np.cumsum(lengths) - lengths
        out = {k: np.zeros(len(lengths), np.int64 if k.endswith(tuple(COUNTS)) else float) for k in names}
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            places = starts[rows] + np.arange(n)[:, None]
            with np.errstate(all="ignore"):
                found = find({s: v[places] for s, v in zip(signals, values)})
            for k in names:
                out[k][rows] = found[k]
        # What a missing reading leaves undefined is null.
        gaps = np.zeros(len(lengths), bool)
        for c in columns:
            if c.flatten().null_count:
                missing = c.flatten().is_null().to_numpy(zero_copy_only=False)
                gaps[np.repeat(np.arange(len(lengths)), lengths)[missing]] = True
        return pa.StructArray.from_arrays([pa.array(v, mask=gaps & np.isnan(v)) for v in out.values()], names=names)

    return features(*arrays.values())


def window_statistics(arrays: dict[str, Column], signals: dict[str, str], features: list[str],
                      cross: list[str], window_size: int, fs: float, gravity: float) -> Column:
    """Struct of ``<prefix><feature>`` for each signal in ``signals`` (prefix by signal), then the
    features ``cross`` of the axes together. ``arrays`` holds the array column of each signal."""
    names = [f"{p}{k}" for p in signals.values() for k in features] + cross

    def find(values: dict[str, np.ndarray]) -> Found:
        found = {f"{p}{k}": v for s, p in signals.items()
                 for k, v in signal_statistics(values[s], features, window_size, fs).items()}
        if cross:
            found |= cross_statistics(*[values[a] for a in AXES], values.get("acc_magnitude"), gravity)
        return found

    return _over_windows(arrays, names, find)
