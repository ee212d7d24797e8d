"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.session import discard, materialize


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, total, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        if n:
            ends = total + np.cumsum(batch.column("size").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(ends),
                 pa.array(np.arange(rows, rows + n))],
                names=[*batch.schema.names, "part", "local_end", "local_row"])
            total, rows = int(ends[-1]), rows + n


def byte_shards(docs: DataFrame, shards: int, overhead: int = 8,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Assign each document to one of ``shards`` contiguous runs of about equal bytes.

    A document's size is the UTF-8 length of its text plus ``overhead``; a null text has
    length 0. Documents stand in ascending doc_id order, null ids first, and rows that share
    an id by their text's checksum. A document belongs to the shard in which its middle byte
    lies, so a shard's size is off its target by at most the larger of the documents at its
    borders. Returns doc_id, size, text_crc32, shard (from 0), slot (gapless place in the
    shard) and the document's columns named in ``keep``. An empty table gives no rows.

    Only ids, sizes, checksums and ``keep`` are shuffled. One row per partition carries the totals.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ["doc_id", "text_crc32"]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(F.col("doc_id").cast("long"),
                       (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *keep)
    columns = ", ".join(f"{name} {kind}" for name, kind in slim.dtypes)
    local = materialize(
        slim.repartitionByRange(n, *order).sortWithinPartitions(*order, "size").mapInArrow(
            _running, f"{columns}, part int, local_end long, local_row long"), "shard-sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    before = (local.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows"),
                      F.sum("bytes").over(everywhere).alias("all_bytes")))
    middle = 2 * (F.col("bytes") + F.col("local_end")) - F.col("size")
    # Whole-number division: a rounded quotient could reach ``shards`` for a tiny last document.
    shard = F.call_function("div", middle.cast("decimal(27,0)") * F.lit(shards).cast("decimal(10,0)"),
                            (2 * F.col("all_bytes")).cast("decimal(20,0)"))
    placed = local.join(F.broadcast(before), "part").select(
        "doc_id", "size", "text_crc32", (F.col("rows") + F.col("local_row")).alias("row"),
        shard.cast("int").alias("shard"), *keep)
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"),
        *keep)


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to the new folder ``path``, one subfolder per shard. Each row is written
    once, also those without an id or with a used one: a key of its own, stored with the row,
    leads it to its place. The subfolders are named by the column ``shard``, and ``slot`` is the
    row's place in its shard. Where the documents have such columns, underscores follow the new
    names."""
    taken = {name.lower() for name in docs.columns}

    def free(name: str) -> str:
        while name in taken:
            name += "_"
        return name

    key, shard, slot = free("row_key"), free("shard"), free("slot")
    keyed = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    placed = byte_shards(keyed, shards, keep=(key,)).select(
        key, F.col("shard").alias(shard), F.col("slot").alias(slot))
    (keyed.join(placed, key).drop(key).repartition(shards, shard)
     .sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path))
    discard(keyed)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 contiguous shards of nearly equal bytes."""
    placed = byte_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
