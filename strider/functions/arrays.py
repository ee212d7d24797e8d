"""Column expressions over ordered numeric arrays, one array per window and signal.

All of them fold over the array in its order, so the result does not depend on how Spark
partitioned the rows that built it. They run in the JVM as higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def using(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)`` with ``value`` computed once, even if ``f`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda v: f(v))[0]


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def array_mean(a: Column) -> Column:
    return array_sum(a) / F.size(a)


def central_moment(a: Column, mean: Column, k: int) -> Column:
    """``mean((v − mean)^k)``."""
    def term(acc, x):
        d = x - mean
        p = d
        for _ in range(k - 1):
            p = p * d
        return acc + p
    return F.aggregate(a, F.lit(0.0).cast("double"), term) / F.size(a)


def sum_of_squares(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def zero_crossings(a: Column, mean: Column) -> Column:
    """Times consecutive values fall on different sides of ``mean``; a value equal to the
    mean counts as not below it."""
    n = F.size(a)
    idx = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    crossed = F.filter(idx, lambda i: (F.get(a, i) < mean) != (F.get(a, i - 1) < mean))
    return F.size(crossed).cast("long")
