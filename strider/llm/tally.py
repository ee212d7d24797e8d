"""Counts of hashed values over all rows, in an array whose size never grows with the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 22
_PARTS = 16
SCHEMA = "slice int, counts binary"


def rows(counts: np.ndarray) -> pa.RecordBatch:
    """A task's own counts as rows to add up."""
    width = np.min_scalar_type(int(counts.max())).newbyteorder("<")
    parts = [p.astype(width).tobytes() for p in np.split(counts, _PARTS)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())],
        names=["slice", "counts"])


def of_hashes(df: DataFrame, column: str) -> DataFrame:
    """Rows to add up for a column of 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SIZE, np.int64)
        for batch in batches:
            h = batch.column(0).drop_null().to_numpy()
            counts += np.bincount(h & (SIZE - 1), minlength=SIZE)
        if counts.any():
            yield rows(counts)

    return df.select(column).mapInArrow(run, SCHEMA)


def total(parts: DataFrame, reduce: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``reduce`` makes of the sums of all tasks' counts. It gets them slice by slice, in the
    tasks, so that the driver holds only its results; a byte or a bit for each count will do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, c in zip(batch.column(0).to_pylist(), batch.column(1)):
                width = len(c.as_buffer()) * _PARTS // SIZE
                got = np.frombuffer(c.as_buffer(), f"<u{width}").astype(np.int64)
                sums[k] = sums[k] + got if k in sums else got
        for k, c in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([reduce(c).tobytes()], pa.binary())],
                names=["slice", "counts"])

    none = reduce(np.zeros(SIZE // _PARTS, np.int64))
    out = [none] * _PARTS
    added = parts.select("slice", "counts").repartition(_PARTS, "slice").mapInArrow(run, SCHEMA)
    for r in added.collect():
        out[r.slice] = np.frombuffer(r.counts, none.dtype)
    return np.concatenate(out)
