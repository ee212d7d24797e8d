"""Special functions as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digamma_asymptotic(x: Column) -> Column:
    """Asymptotic series of the digamma function; accurate to ~1e-11 for x ≥ 6."""
    inv = 1.0 / x
    inv2 = inv * inv
    return (F.log(x) - 0.5 * inv
            - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 / 240.0))))


def digamma(x: Column) -> Column:
    """ψ(x) for x > 0: the asymptotic series, shifted up by six with the recurrence
    ψ(x) = ψ(x + 1) − 1/x when x < 6."""
    x = x.cast("double")
    shifted = _digamma_asymptotic(x + 6.0)
    for i in range(6):
        shifted = shifted - 1.0 / (x + float(i))
    return F.when(x >= 6.0, _digamma_asymptotic(x)).otherwise(shifted)
