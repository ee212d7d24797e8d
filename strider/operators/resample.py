"""Readings at even moments, interpolated between those that were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strider.operators.neighbours import with_neighbour
from strider.schema import AXES

CHUNK_SECONDS = 600
_AT_ONCE = 10_000  # moments that one row is spread to


def resample(samples: DataFrame, hz: float = 25.0) -> DataFrame:
    """Per recording one row for every k whose moment ``k / hz`` lies between its first and last
    reading, both included: recording_id, k, timestamp, the axes and activity.

    Axes are interpolated linearly between the nearest readings before and after; a reading at the
    very moment is taken as it is. The activity is that of the latest reading. Readings without a
    finite time are left out. Those of one time count as one, with the mean of each axis and the
    activity of the lowest sample_id.
    """
    t = F.col("timestamp")
    # A comparison keeps NaN and infinities out: both sort above every finite number.
    finite = samples.where((t < float("inf")) & (t > float("-inf")))
    readings = finite.groupBy("recording_id", "timestamp").agg(
        *[F.avg(a).alias(a) for a in AXES], F.min_by("activity", "sample_id").alias("activity"))
    paired = with_neighbour(readings, ["recording_id"], "timestamp", F.floor(t / CHUNK_SECONDS),
                            ["timestamp", *AXES], "next", after=True)

    def first_at(moment):
        """The first k whose moment isn't before this one, rounding errors put right."""
        k = F.ceil(moment * hz).cast("long")
        return F.when((k - 1) / F.lit(hz) >= moment, k - 1).when(k / F.lit(hz) < moment, k + 1).otherwise(k)

    after = F.when(F.col("next").isNotNull(), first_at(F.col("next.timestamp"))).otherwise(
        first_at(t) + (first_at(t) / F.lit(hz) == t).cast("long"))
    spans = paired.withColumns({"low": first_at(t), "high": after - 1}).where("low <= high")
    parts = spans.withColumn("part", F.explode(F.sequence("low", "high", F.lit(_AT_ONCE))))
    moments = parts.withColumn("k", F.explode(F.sequence("part", F.least("high", F.col("part") + (_AT_ONCE - 1)))))
    at = F.col("k") / F.lit(hz)
    share = (at - t) / (F.col("next.timestamp") - t)
    return moments.select(
        "recording_id", "k", at.alias("timestamp"),
        *[F.when(at == t, F.col(a)).otherwise(F.col(a) + (F.col(f"next.{a}") - F.col(a)) * share).alias(a)
          for a in AXES], "activity")
