"""Benchmark passages in training texts, found by suffix arrays over the texts' words.

Each task takes its documents in shards of a few megabytes and sorts all their suffixes. A
binary search of every benchmark suffix in that order finds where its first words stand
verbatim. Neighbouring finds are joined to the longest common passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.text import PUNCTUATION, buffer, slices, words

_FOUND = ("doc_id long, n_words long, n_hit long, items array<long>, passages array<struct<"
          "item_id: long, doc_word: long, item_word: long, n_words: long>>")
_PASSAGE = pa.struct([("item_id", pa.int64()), ("doc_word", pa.int64()),
                      ("item_word", pa.int64()), ("n_words", pa.int64())])
_STEP = 4  # words in one 64-bit sort key, 16 bits of hash each


def _codes(hashes: np.ndarray) -> np.ndarray:
    """16 bits of each word's hash, never 0 or the largest value."""
    return (hashes >> np.uint64(48)) % np.uint64(65534) + np.uint64(1)


def _keys(codes: np.ndarray, at: int, n: int) -> np.ndarray:
    """For each of the first ``n`` positions, four codes from ``at`` words on, as one key."""
    padded = np.concatenate([codes, np.zeros(at + _STEP, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(at, at + _STEP):
        key = key << np.uint64(16) | padded[k:k + n]
    return key


class _SuffixArray:
    """Positions of all words of a shard, in the order of the words that follow."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, depth: int):
        n = len(hashes)
        # A gap after each document, so that no suffix runs on into the next.
        self.shift = np.repeat(np.arange(len(first) - 1), np.diff(first))
        codes = np.zeros(n + len(first), np.uint64)
        codes[np.arange(n) + self.shift] = _codes(hashes)
        self.hashes = np.zeros(n + len(first) + depth, np.uint64)
        self.hashes[np.arange(n) + self.shift] = hashes
        self.keys = [_keys(codes, at, len(codes)) for at in range(0, depth, _STEP)]
        order = np.argsort(self.keys[0])
        for level in range(1, len(self.keys)):  # only ties need another look
            same = np.ones(len(order), bool)
            for key in self.keys[:level]:
                same[1:] &= key[order[1:]] == key[order[:-1]]
            same[0] = False
            tied = np.flatnonzero(same | np.append(same[1:], False))
            run = np.cumsum(~same)[tied]
            order[tied] = order[tied][np.lexsort((self.keys[level][order[tied]], run))]
        self.order = order
        self.sorted = self.keys[0][order]

    def find(self, window: np.ndarray) -> np.ndarray:
        """All positions, with gaps counted, where ``window`` stands verbatim."""
        codes = _codes(window)
        low, high = 0, len(self.order)
        for level, at in enumerate(range(0, len(window), _STEP)):
            part = codes[at:at + _STEP]
            left = right = 0
            for k in range(_STEP):
                left = left << 16 | (int(part[k]) if k < len(part) else 0)
                right = right << 16 | (int(part[k]) if k < len(part) else 65535)
            key = self.sorted[low:high] if not level else self.keys[level][self.order[low:high]]
            low, high = (low + int(np.searchsorted(key, np.uint64(left), "left")),
                         low + int(np.searchsorted(key, np.uint64(right), "right")))
            if low >= high:
                return self.order[:0]
        at = self.order[low:high]
        same = np.ones(len(at), bool)
        for k, h in enumerate(window):
            same &= self.hashes[at + k] == h
        return at[same]

    def possible(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which windows can occur at all, by the range of their first words' key."""
        return np.flatnonzero(np.searchsorted(self.sorted, lows, "left")
                              < np.searchsorted(self.sorted, highs, "right"))


def _ready(items: list[tuple], window: int) -> tuple:
    """All windows of some items, given as (id, word hashes): the ids, each window's item, its first
    word in the item and in the joined hashes, its length, the least and largest first key that it
    can have, and the joined hashes."""
    sizes = np.array([len(h) for _, h in items])
    windows = np.maximum(sizes - window + 1, 1)
    owner = np.repeat(np.arange(len(items)), windows)
    start = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
    at, length = start + (np.cumsum(sizes) - sizes)[owner], np.minimum(sizes, window)[owner]
    hashes = np.concatenate([h for _, h in items])
    codes, keys = _codes(hashes), []
    for fill in (0, 65535):
        key = np.zeros(len(at), np.uint64)
        for k in range(_STEP):
            code = np.where(k < length, codes[np.minimum(at + k, len(codes) - 1)], np.uint64(fill))
            key = key << np.uint64(16) | code
        keys.append(key)
    return [i for i, _ in items], owner, start, at, length, *keys, hashes


def _blocks(benchmark: DataFrame, window: int, most_words: int) -> Iterator[Broadcast]:
    """The benchmark's windows in broadcast blocks of about ``most_words`` words. A block lies in a
    file once it is broadcast, so only one is in the driver's memory."""
    spark, block, held = benchmark.sparkSession, [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        hashes, _ = words(*buffer(pa.array([row.text], pa.string())), PUNCTUATION)
        if len(hashes):
            block.append((row.item_id, hashes))
            held += len(hashes)
        if held >= most_words:
            yield spark.sparkContext.broadcast(_ready(block, window))
            block, held = [], 0
    if block:
        yield spark.sparkContext.broadcast(_ready(block, window))


def _in_turn(blocks: list[Broadcast]) -> Iterator[tuple]:
    """The blocks' contents. Of several blocks each is dropped after its turn and read from its
    file the next time, so that a worker's memory doesn't grow with the benchmark."""
    for block in blocks:
        yield block.value
        if len(blocks) > 1 and block._path:
            del block._value


def _search(batch: pa.RecordBatch, blocks: list, window: int):
    """Per document of one shard: the index of its first word, which words are hit, and all
    finds as (document, item, start in document, start in item, words)."""
    hashes, first = words(*buffer(batch.column("text")), PUNCTUATION)
    edge = np.zeros(len(hashes) + 1, np.int64)
    finds = []
    if len(hashes):
        array = _SuffixArray(hashes, first, window)
        owner = np.zeros(len(array.hashes), np.int64)
        owner[np.arange(len(hashes)) + array.shift] = array.shift
        for ids, item, start, place, length, lows, highs, joined in _in_turn(blocks):
            for k in array.possible(lows, highs):
                n = int(length[k])
                at = array.find(joined[place[k]:place[k] + n])
                if len(at):
                    doc = owner[at]
                    np.add.at(edge, at - doc, 1)
                    np.add.at(edge, at - doc + n, -1)
                    finds += [(d, ids[item[k]], a, int(start[k]), n) for d, a in
                              zip(doc.tolist(), (at - doc - first[doc]).tolist())]
    return first, np.cumsum(edge)[:-1] > 0, finds


def _longest(finds: list[tuple]) -> dict[int, list[dict]]:
    """Finds that continue one another joined to single passages, by document."""
    out: dict[int, list[dict]] = {}
    last = None
    for doc, item, at, start, n in sorted(finds, key=lambda f: (
            f[0], f[1] is None, f[1] or 0, f[2] - f[3], f[2])):
        if last and last[0] == (doc, item, at - start) and at <= last[1]["doc_word"] + last[1]["n_words"]:
            last[1]["n_words"] = at + n - last[1]["doc_word"]
            continue
        last = ((doc, item, at - start),
                {"item_id": item, "doc_word": at, "item_word": start, "n_words": n})
        out.setdefault(doc, []).append(last[1])
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  most_words: int = 1 << 21) -> DataFrame:
    """Where benchmark items stand verbatim in the documents.

    Words are runs of ASCII letters, digits and anything beyond ASCII; A-Z counts as a-z. Any
    ``window`` consecutive words of an item count, or all of them if it has fewer. Returns one
    row per document: doc_id, n_words, n_hit (words inside any occurrence), items (ids found,
    ascending) and passages (longest matches with their places in document and item). A null
    or empty text has no words. An item with a null id hits words but isn't listed. Null and
    repeated doc_ids keep their rows. An empty benchmark hits nothing.
    """
    blocks = list(_blocks(benchmark, window, most_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, hit, finds = _search(batch, blocks, window)
            total = np.concatenate([[0], np.cumsum(hit)])
            passages = _longest(finds)
            each = [passages.get(k, []) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(total[first[1:]] - total[first[:-1]]),
                 pa.array([sorted({p["item_id"] for p in x} - {None}) for x in each],
                          pa.list_(pa.int64())), pa.array(each, pa.list_(_PASSAGE))],
                names=["doc_id", "n_words", "n_hit", "items", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      most_words: int = 1 << 21) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark (see
    ``find_passages``)."""
    blocks = list(_blocks(benchmark, window, most_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, hit, _ = _search(batch, blocks, window)
            total = np.concatenate([[0], np.cumsum(hit)])
            yield batch.filter(pa.array(total[first[1:]] == total[first[:-1]]))

    return docs.mapInArrow(run, docs.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
