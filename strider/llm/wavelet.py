"""Token files as wavelet matrices: compressed bit planes that answer access, count and
occurrence queries without being unpacked.

A shard is one Parquet file of the written folder and holds a contiguous range of document
ids. Its rows are blocks: the documents' ids and lengths, one bit plane per bit of a token
id, and for each plane the number of ones before every 1,024th position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.llm.text import slices
from strider.llm.tokens import tokenizer
from strider.session import run_folder

_EVERY = 1024
_BLOCK = ("shard int, block int, local_start long, n_tokens long, doc_ids array<long>, "
          "lengths array<long>, planes array<binary>, ranks array<binary>, zeros array<long>")


class WaveletMatrix:
    """A sequence of ``n`` unsigned integers, most significant plane first. In each plane the
    numbers with a 0 in the plane before come first, otherwise in unchanged order."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks, zeros, now = [], [], [], values
        for k in reversed(range(bits)):
            ones = ((now >> values.dtype.type(k)) & values.dtype.type(1)).astype(bool)
            packed = np.packbits(ones)
            padded = np.zeros(-(-len(packed) // 128) * 128, np.uint8)
            padded[:len(packed)] = packed
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, 16).sum(1)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            low = np.flatnonzero(~ones)
            zeros.append(len(low))
            now = np.concatenate([now.take(low), now.take(np.flatnonzero(ones))])
        return cls(len(values), planes, ranks, zeros)

    def _ones(self, k: int, at: int) -> int:
        """Ones in plane ``k`` before position ``at``."""
        block = at // _EVERY
        rest = np.unpackbits(self.planes[k][block * 128:-(-at // 8)], count=at - block * _EVERY)
        return int(self.ranks[k][block]) + int(rest.sum())

    def _select(self, k: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where in plane ``k`` the bits equal to ``bit`` with these numbers stand, from 0. Only
        the stretches that hold them are unpacked."""
        before = self.ranks[k].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _EVERY - before
        block = np.searchsorted(before, nth, "right") - 1
        used, row = np.unique(block, return_inverse=True)
        packed = self.planes[k].take(used[:, None] * 128 + np.arange(128), mode="clip")
        same = np.flatnonzero(np.unpackbits(packed) == bit)
        first = np.searchsorted(same, np.arange(len(used)) * _EVERY)
        found = same[first[row] + nth - before[block]]
        return used[found // _EVERY] * _EVERY + found % _EVERY

    def access(self, at: int) -> int:
        """The value at one position."""
        value = 0
        for k in range(len(self.planes)):
            bit = self.planes[k][at // 8] >> (7 - at % 8) & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        low, high, bits = 0, end, len(self.planes)
        for k in range(bits):
            a, b = self._ones(k, low), self._ones(k, high)
            one = value >> (bits - 1 - k) & 1
            low, high = (self.zeros[k] + a, self.zeros[k] + b) if one else (low - a, high - b)
        return low, high

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, self.n if end is None else end)
        return high - low

    def find(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        if value >> len(self.planes):
            return np.zeros(0, np.int64)
        low, high = self._range(value, self.n)
        at = np.arange(low, high)
        for k in reversed(range(len(self.planes) if len(at) else 0)):
            bit = value >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, bit, at - (self.zeros[k] if bit else 0))
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        now = np.zeros(self.n, kind)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.n).view(bool)
            above = np.empty(self.n, kind)
            above[np.flatnonzero(~ones)] = now[:self.zeros[k]]
            above[np.flatnonzero(ones)] = now[self.zeros[k]:] | kind(
                1 << (len(self.planes) - 1 - k))
            now = above
        return now


def _encode(path: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, start = TaskContext.get().partitionId(), 0, 0
        words = tokenizer(path)
        bits = max(words.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        kind = np.dtype("<u2" if bits <= 16 else "<u4")
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []

        def full() -> pa.RecordBatch:
            nonlocal block, start
            values = np.concatenate(parts)
            matrix = WaveletMatrix.build(values, bits)
            out = pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "local_start": start, "n_tokens": len(values),
                "doc_ids": doc_ids, "lengths": lengths,
                "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks], "zeros": matrix.zeros,
            }], schema=pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("local_start", pa.int64()),
                ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                ("ranks", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64()))]))
            block, start = block + 1, start + len(values)
            return out

        for batch in slices(batches, "text", 4 * block_tokens):
            ids, at = words.encode(batch.column("text"), end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += np.diff(at).tolist()
            parts.append(ids.astype(kind))
            if sum(map(len, parts)) >= block_tokens:
                yield full()
                doc_ids, lengths, parts = [], [], []
        if parts:
            yield full()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      block_tokens: int = 1 << 20) -> None:
    """Encode every whole ``text`` and write the ids, each document closed by ``end_id``, in
    ascending ``doc_id`` order to the new folder ``path``.

    A null or empty text is the end id alone. Rows with a null id come first; rows that share
    an id all stay, side by side. Columns other than doc_id and text are not written. A block
    closes with the document that fills it. A lost task writes its shard again.
    """
    order = ["doc_id", F.xxhash64("text")]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(n, *order).sortWithinPartitions(*order)
     .mapInArrow(_encode(tokenizer_file, end_id, block_tokens), _BLOCK)
     .write.option("compression", "zstd").parquet(path))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a written folder, with the number of ids in all shards before theirs."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row for each shard: a window and a broadcast bounded by the number of files.
    before = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("shard_start")))
    return blocks.join(F.broadcast(before), "shard")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for row in range(batch.num_rows):
            r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            yield r, WaveletMatrix(r["n_tokens"], r["planes"], r["ranks"], r["zeros"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a written folder: doc_id, start (the number of ids in all
    documents before it), n_tokens, ids (packed little-endian 32-bit integers)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, matrix in _matrices(batches):
            lengths = np.array(r["lengths"], np.int64)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            raw = matrix.decode().astype("<u4")
            for low in range(0, len(ends), 1000):  # smaller batches for the way back
                high = min(low + 1000, len(ends))
                yield pa.RecordBatch.from_arrays([
                    pa.array(r["doc_ids"][low:high], pa.int64()),
                    pa.array(starts[low:high] + (r["shard_start"] + r["local_start"])),
                    pa.array(lengths[low:high]),
                    pa.array([raw[a:b].tobytes() for a, b in
                              zip(starts[low:high], ends[low:high])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return _blocks(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def count_token(spark: SparkSession, path: str, token_id: int) -> int:
    """How often a token stands in a written folder. No file is decoded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([matrix.count(token_id)], pa.int64())], names=["n"])

    blocks = spark.read.schema(_BLOCK).parquet(path).select("n_tokens", "planes", "ranks", "zeros")
    return blocks.mapInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every occurrence of a token in a written folder: doc_id, place (its number in the
    document, from 0) and position (its number among all ids of the folder). Only the stretches
    of the bit planes that lead to an occurrence are unpacked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, matrix in _matrices(batches):
            at = matrix.find(token_id)
            ends = np.cumsum(np.array(r["lengths"], np.int64))
            doc = np.searchsorted(ends, at, "right")
            begin = np.concatenate([[0], ends])[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(r["doc_ids"], pa.int64()).take(pa.array(doc)), pa.array(at - begin),
                 pa.array(at + (r["shard_start"] + r["local_start"]))], names=["doc_id", "place", "position"])

    return _blocks(spark, path).mapInArrow(run, "doc_id long, place long, position long")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> dict[int, int]:
    """The token ids at some positions of a written folder, counted over all its ids. Only blocks
    that hold one of them are read into a task; positions beyond the end are left out."""
    asked = np.unique(np.array(positions, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r, matrix in _matrices(batches):
            begin = r["shard_start"] + r["local_start"]
            own = asked[(asked >= begin) & (asked < begin + r["n_tokens"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([matrix.access(int(k) - begin) for k in own], pa.int64())],
                names=["position", "token_id"])

    begin = F.col("shard_start") + F.col("local_start")
    held = F.exists(F.lit(asked.tolist()).cast("array<long>"),
                    lambda k: (k >= begin) & (k < begin + F.col("n_tokens")))
    found = _blocks(spark, path).where(held).mapInArrow(run, "position long, token_id long")
    return {r.position: r.token_id for r in found.collect()}


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet-matrix files and read them back: per document
    its place in the stream, its length and a checksum of its ids."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
