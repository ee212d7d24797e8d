"""Cleaning of sample tables: missing axes, missing labels, 3-sigma outliers and the derived
magnitude columns, plus the per-step row counts the cleaning job reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.schema import AXES, GRAVITY, UNKNOWN_LABEL
from strider.session import materialize


def drop_missing_axes(df: DataFrame, axes: list[str] = AXES) -> DataFrame:
    """Drop readings that lack any of the axes."""
    return df.dropna(subset=axes)


def fill_unknown_label(df: DataFrame, label: str = "activity") -> DataFrame:
    """A missing label becomes ``'unknown'``, an ordinary class from then on."""
    if label not in df.columns:
        return df
    return df.withColumn(label, F.coalesce(F.col(label), F.lit(UNKNOWN_LABEL)))


def clip_bounds(df: DataFrame, axes: list[str] = AXES,
                n_sigma: float = 3.0) -> list[tuple[str, float | None, float | None]]:
    """Mean and sample standard deviation of each axis in turn, each taken over the rows
    that survive clipping on the previous axes. Only these scalars reach the driver; pass
    a materialised ``df`` so each pass is a columnar scan."""
    bounds = []
    current = df
    for axis in axes:
        mean, std = current.agg(F.avg(axis), F.stddev_samp(axis)).first()
        bounds.append((axis, mean, std))
        current = current.filter(_within(axis, mean, std, n_sigma))
    return bounds


def _within(axis: str, mean: float | None, std: float | None, n_sigma: float) -> Column:
    """Keep rows within ``n_sigma`` standard deviations of ``mean``; an undefined deviation
    keeps every row."""
    if std is None or mean is None:
        return F.lit(True)
    return F.abs(F.col(axis) - F.lit(float(mean))) <= F.lit(n_sigma) * F.lit(float(std))


def sigma_clip(df: DataFrame, axes: list[str] = AXES, n_sigma: float = 3.0,
               bounds: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """For each axis in order, drop rows farther than ``n_sigma`` sample standard deviations
    from the mean of the rows still present."""
    bounds = bounds if bounds is not None else clip_bounds(df, axes, n_sigma)
    out = df
    for axis, mean, std in bounds:
        out = out.filter(_within(axis, mean, std, n_sigma))
    return out


def derive_magnitudes(df: DataFrame, gravity: float = GRAVITY) -> DataFrame:
    """Add the vector magnitude, the vertical axis without gravity and the magnitude of the
    gravity-free vector."""
    x, y, z = F.col("acc_x"), F.col("acc_y"), F.col("acc_z")
    zg = z - F.lit(gravity)
    return df.withColumns({
        "acc_magnitude": F.sqrt(x * x + y * y + z * z),
        "acc_z_no_gravity": zg,
        "acc_total_no_gravity": F.sqrt(x * x + y * y + zg * zg),
    })


def complete_samples(samples: DataFrame) -> DataFrame:
    """Readings with all three axes, missing activity labelled ``'unknown'``."""
    return fill_unknown_label(drop_missing_axes(samples))


def clean_samples(samples: DataFrame, n_sigma: float = 3.0, materialize_input: bool = True
                  ) -> DataFrame:
    """De-duplicated readings into cleaned readings: drop incomplete rows, label missing
    activity, clip outliers axis by axis and add the magnitude columns.

    The complete readings are written once to the shared folder (``materialize_input``),
    so the three clipping passes and the final filter scan a table instead of repeating
    the de-duplicating shuffle.
    """
    complete = complete_samples(samples)
    if materialize_input:
        complete = materialize(complete, "complete-samples")
    return derive_magnitudes(sigma_clip(complete, AXES, n_sigma))


def cleaning_report(raw: DataFrame, deduped: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Rows left and removed by each cleaning step, as one row per step.

    The de-duplicated readings are written once; the clipping bounds come from three
    columnar passes over them, and all counts from one aggregate plus a count of the raw
    input.
    """
    deduped = materialize(deduped, "deduped-samples")
    bounds = clip_bounds(complete_samples(deduped), AXES, n_sigma)
    (_, mx, sx), (_, my, sy), (_, mz, sz) = bounds
    cx, cy, cz = (_within("acc_x", mx, sx, n_sigma), _within("acc_y", my, sy, n_sigma),
                  _within("acc_z", mz, sz, n_sigma))
    ok = F.col("acc_x").isNotNull() & F.col("acc_y").isNotNull() & F.col("acc_z").isNotNull()
    counts = deduped.agg(
        F.count(F.lit(1)).alias("dedupe"),
        F.count_if(ok).alias("drop_missing_axes"),
        F.count_if(ok & cx).alias("clip_acc_x"),
        F.count_if(ok & cx & cy).alias("clip_acc_y"),
        F.count_if(ok & cx & cy & cz).alias("clip_acc_z"),
    ).withColumn("input", F.lit(raw.count()))
    steps = ["input", "dedupe", "drop_missing_axes", "clip_acc_x", "clip_acc_y", "clip_acc_z"]
    rows = []
    for i, s in enumerate(steps):
        removed = F.lit(0) if i == 0 else F.col(steps[i - 1]) - F.col(s)
        rows.append(F.struct(
            F.lit(i + 1).cast("int").alias("step_no"), F.lit(s).alias("step"),
            removed.cast("bigint").alias("rows_removed"), F.col(s).cast("bigint").alias("rows_after"),
        ))
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
