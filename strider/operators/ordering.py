"""Dense 0-based positions of rows within groups, in a given order, without funnelling a group
through one task.

A plain ``row_number()`` over ``Window.partitionBy(keys)`` sorts each group in one task, and
with no key the whole table in one task. Here the rows are range-partitioned on the full sort
key instead, so a group that holds a third of the table spreads over a third of the
partitions. Each sorted partition numbers its rows locally, and a group that continues from
earlier partitions adds the count of its rows there. Those offsets come from a summary of at
most one row per partition, so the broadcast side is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strider.session import materialize

_PID = "__pid"
_LPOS = "__lpos"
_LEND = "__lend"
_ALL = "__all"


def _local_positions(keys: list[str], weight: str | None):
    """Per sorted partition: the partition id and, for each row, the sum of ``weight`` (1 when
    None) over the rows before it in its run of equal keys in that partition, plus the same
    sum including the row. A run may continue across Arrow batches."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        prev_end = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            w = (np.ones(n, dtype=np.int64) if weight is None
                 else batch.column(weight).to_pandas().fillna(0).to_numpy(dtype=np.int64))
            change = np.zeros(n, dtype=bool)
            cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            for c in cols:
                change[1:] |= c[1:] != c[:-1]
            first = tuple(c[0] for c in cols)
            continues = prev_key is not None and first == prev_key
            change[0] = not continues
            csum = np.cumsum(w)
            # Inclusive running sum at the row before each run start (0 for the batch start).
            before = np.concatenate([[0], csum[:-1]])
            base = np.maximum.accumulate(np.where(change, before, -1))
            carried = prev_end if continues else 0
            start_base = np.where(base >= 0, base, -carried)
            end = csum - start_base
            # All other columns pass through untouched.
            added = [np.full(n, pid, dtype=np.int32), end - w, end]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)],
                                             names=[*batch.schema.names, _PID, _LPOS, _LEND])
            prev_key = tuple(c[-1] for c in cols)
            prev_end = int(end[-1])

    return run


def running_total(df: DataFrame, keys: list[str], order: list[Column], out: str,
                  weight: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 when None, giving a 0-based position) over the
    rows before each row within its ``keys`` group in ``order``.

    ``order`` must make a total order within each group (end it with a unique column), and
    the key columns must not be null. With no keys the whole table is one series. The rows
    are written once, with their partition ids, to the shared folder, so both reads of them
    see the same partitions whatever happens to executors.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = not keys
    if whole:
        df = df.withColumn(_ALL, F.lit(0))
        keys = [_ALL]
    sort_key = [F.col(k).asc() for k in keys] + list(order)
    ranged = df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    schema = T.StructType(df.schema.fields + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LPOS, T.LongType(), False),
        T.StructField(_LEND, T.LongType(), False),
    ])
    local = materialize(ranged.mapInArrow(_local_positions(keys, weight), schema),
                        "running-total")

    # Last run of each partition: its key and its total there; first key of each partition.
    last = F.max(F.struct(*[F.col(k) for k in keys], F.col(_LEND).alias("total")))
    first = F.min(F.struct(*[F.col(k) for k in keys]))
    summary = local.groupBy(_PID).agg(last.alias("last"), first.alias("first"))
    emits = summary.select(
        F.col(_PID), *[F.col(f"last.{k}").alias(k) for k in keys],
        F.lit(1).alias("kind"), F.col("last.total").alias("cnt"))
    queries = summary.select(
        F.col(_PID), *[F.col(f"first.{k}").alias(k) for k in keys],
        F.lit(0).alias("kind"), F.lit(0).cast("long").alias("cnt"))
    w = Window.partitionBy(*keys).orderBy(_PID, "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (emits.unionByName(queries)
               .withColumn("off", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
               .filter((F.col("kind") == 0) & (F.col("off") > 0))
               .select(_PID, *keys, "off"))
    # At most one offset per partition: a broadcast whose size is bounded by n.
    joined = local.join(F.broadcast(offsets), [_PID, *keys], "left")
    result = joined.withColumn(out, F.col(_LPOS) + F.coalesce(F.col("off"), F.lit(0)))
    return result.drop(_PID, _LPOS, _LEND, "off", *([_ALL] if whole else []))


def index_within(df: DataFrame, keys: list[str], order: list[Column], out: str = "rn",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``keys`` group in ``order``
    (see ``running_total``)."""
    return running_total(df, keys, order, out, None, num_partitions)
