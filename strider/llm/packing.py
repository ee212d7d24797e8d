"""Packing of documents into training sequences of equal length by concatenating and cutting.

All token streams are thought of as one. The first pass encodes each document once and notes
how many tokens precede it in its partition; the totals of the partitions, added up, turn that
into a place in the whole stream. The second pass cuts at every multiple of the sequence
length. A document that crosses such a border gives one piece on either side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import SparkSession

from strider.llm.text import slices
from strider.llm.tokens import tokenizer
from strider.session import materialize


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start, words = TaskContext.get().partitionId(), 0, tokenizer(path)
        for batch in slices(batches, "text"):
            ids, at = words.encode(batch.column("text"), end_id)
            n, ends = np.diff(at), start + at[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part, np.int32)), pa.array(ends - n), pa.array(n),
                 batch.column("doc_id"),
                 pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                names=["part", "local_start", "doc_tokens", "doc_id", "packed"])
            start = int(ends[-1])

    return run


def _cut(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype(f"<u{width}")
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                begin = batch.column("stream_start").to_numpy()
                n = batch.column("doc_tokens").to_numpy()
                first, last = begin // length, (begin + n - 1) // length
                pieces = last - first + 1
                row = np.repeat(np.arange(len(n)), pieces)
                sequence = first[row] + np.arange(len(row)) - np.repeat(
                    np.cumsum(pieces) - pieces, pieces)
                a = np.maximum(begin[row], sequence * length)
                b = np.minimum(begin[row] + n[row], (sequence + 1) * length)
                packed = [np.frombuffer(x.as_buffer(), kind) for x in batch.column("packed")]
                ids = [packed[r][s:e].astype("<u4").tobytes()
                       for r, s, e in zip(row, a - begin[row], b - begin[row])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(a - begin[row]),
                     pa.array(b - a), pa.array(n[row]), pa.array(sequence),
                     pa.array(a - sequence * length), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                           "ids"])

    return run


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens; only the last sequence can
    be shorter.

    Per piece: doc_id, start (tokens of its document before it), length, doc_tokens (of the
    whole document with its end id), sequence_id, offset (place in the sequence) and ids
    (packed little-endian 32-bit integers). A null or empty text is its end id alone. Null and
    repeated ids stay as they are, other columns are left out. The encoded documents are
    written once, so both passes see the same order whatever happens to executors.
    """
    encoded = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _encode(tokenizer_file, end_id),
            "part int, local_start long, doc_tokens long, doc_id long, packed binary"),
        "encoded-documents")
    # One row for each partition of the first pass: that bounds the window and the broadcast.
    before = (encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(
                  Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("part_start")))
    placed = encoded.join(F.broadcast(before), "part").select(
        "doc_id", "doc_tokens", (F.col("part_start") + F.col("local_start")).alias("stream_start"),
        "packed")
    return placed.mapInArrow(
        _cut(length, tokenizer(tokenizer_file).dtype.itemsize),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "ids binary")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's
    ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
