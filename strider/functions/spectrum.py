"""Spectral features of window arrays: an Arrow-batched NumPy FFT.

Spark has no Fourier transform, so this is the one feature family computed in Python. Each
Arrow batch of windows is stacked into a matrix and transformed at once; windows of other
lengths are handled length by length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strider.schema import BAND_EDGES

SPECTRUM_FIELDS = ["dominant_freq", "dominant_freq_magnitude", "spectral_energy",
                   "band_0_energy", "band_1_energy", "band_2_energy", "spectral_entropy"]

SPECTRUM_TYPE = T.StructType([T.StructField(f, T.DoubleType()) for f in SPECTRUM_FIELDS])


def spectrum_of_matrix(values: np.ndarray, fs: float) -> np.ndarray:
    """Spectral features of each row of ``values`` (windows × n), as a (windows × 7) array.

    Bins are k = 1 … (n − 1)//2 at k·fs/n Hz: no DC and no Nyquist bin. Magnitudes are those
    of the unnormalised DFT, with no taper or detrending; a constant window has none.
    """
    rows, n = values.shape
    out = np.zeros((rows, len(SPECTRUM_FIELDS)))
    k_max = (n - 1) // 2
    if rows == 0 or k_max < 1:
        return out
    mags = np.abs(np.fft.rfft(values, axis=1))[:, 1:k_max + 1]
    constant = values.max(axis=1) == values.min(axis=1)
    mags[constant] = 0.0
    freqs = np.arange(1, k_max + 1) * fs / n
    power = mags * mags
    energy = power.sum(axis=1)
    best = np.argmax(mags, axis=1)
    out[:, 0] = freqs[best]
    out[:, 1] = mags[np.arange(rows), best]
    out[:, 2] = energy
    edges = BAND_EDGES + [fs / 2]
    for b in range(3):
        in_band = (freqs >= edges[b]) & (freqs < edges[b + 1])
        out[:, 3 + b] = power[:, in_band].sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        p = power / energy[:, None]
        terms = np.where(p > 0, -p * np.log2(np.where(p > 0, p, 1.0)), 0.0)
    out[:, 6] = np.where(energy > 0, terms.sum(axis=1), 0.0)
    no_power = energy == 0
    out[no_power, 0] = freqs[0]
    out[no_power, 1] = 0.0
    return out


def spectrum_features(values: Column, fs: float) -> Column:
    """Struct of ``SPECTRUM_FIELDS`` for an array column sampled at ``fs`` Hz."""

    @F.pandas_udf(SPECTRUM_TYPE)
    def spectrum(arrays: pd.Series) -> pd.DataFrame:
        result = np.zeros((len(arrays), len(SPECTRUM_FIELDS)))
        lengths = arrays.map(len).to_numpy()
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            matrix = np.stack(arrays.iloc[rows].to_numpy()) if n else np.zeros((len(rows), 0))
            result[rows] = spectrum_of_matrix(matrix.astype(float).reshape(len(rows), n), fs)
        return pd.DataFrame(result, columns=SPECTRUM_FIELDS)

    return spectrum(values)
