"""Which tokens of one tokenizer stand for which tokens of another, text by text and over all texts.

Two tokenizers cut the same bytes. A dictionary of each one's token ends gives, by intersection, the
offsets where both end a token. Sorted, these cut both id lists into groups, and within a group
every pair of tokens whose bytes overlap is a link.

Neither tokenizer here joins bytes across the start of a word, so that start is always a common
offset. A worker therefore aligns each piece of text once and looks it up from then on.

How often a pair is linked in all texts has to come back to every text that holds it. Texts are
kept in blocks of bounded size: a block sends each of its pairs once, gets its count back once, and
sums up its texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strider.llm.pieces import PieceBook
from strider.llm.text import buffer, hashed_pieces, slices
from strider.llm.tokens import WIDE_BLANKS
from strider.session import discard, materialize

_BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
          "groups_sha256 array<string>, n_pairs array<long>, at binary, times binary, "
          "pairs array<long>, links array<long>")


def align(a: list[int], a_ends: list[int], b: list[int],
          b_ends: list[int]) -> tuple[list[str], list[tuple[int, int]]]:
    """The groups, as ``a1,a2|b1``, and the linked pairs of two id lists over the same bytes.
    ``a_ends`` and ``b_ends`` hold the offset at which each token ends."""
    a_at = {end: k for k, end in enumerate(a_ends, 1)}
    b_at = {end: k for k, end in enumerate(b_ends, 1)}
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        next_i, next_j = a_at[end], b_at[end]
        groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
        while i < next_i and j < next_j:
            links.append((a[i], b[j]))
            first = min(a_ends[i], b_ends[j])
            i, j = i + (a_ends[i] == first), j + (b_ends[j] == first)
    return groups, links


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself where it
    is printable Latin-1, else the next free one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}


class Aligner:
    """Aligns texts, each with a blank put before it, between a byte-level tokenizer (A) and a
    sentencepiece model (B) that puts this blank itself. ``remember`` bounds the pieces kept."""

    def __init__(self, byte_file: str, piece_file: str, remember: int = 250_000):
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        of = _byte_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            self.a_bytes[k] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k)
                        else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        # A token of B may go on beyond a blank of these kinds: such texts are aligned whole.
        crossing = {c for k, name in enumerate(names) if not (self.b.is_byte(k) or self.b.is_control(k))
                    for c in re.findall(r"(?<=[^ \t\n\v\f\r])[\t\n\v\f\r]", name)}
        self.odd = re.compile(f"[{WIDE_BLANKS}{''.join(map(re.escape, crossing))}]")
        self.book = PieceBook(self._learn, [np.int64, np.int64, object], remember)

    def _learn(self, pieces: list[str]) -> list[tuple]:
        found = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        # B puts a blank first. No token joins a line feed with anything, so both can be cut off.
        other = self.b.encode(["\n" + p for p in pieces], num_threads=1)
        numbers, links, texts = [], [], []
        for piece, a, b in zip(pieces, found, other):
            row = self._piece(piece.encode(), a, b[2:])
            numbers.append(row[0])
            links.append(row[1])
            texts.append(row[2])
        sizes = np.fromiter(map(len, links), np.int64, len(links))
        return [(np.array(numbers, np.int64).reshape(-1), np.full(len(numbers), 4)),
                (np.fromiter(chain.from_iterable(links), np.int64, sizes.sum()), sizes),
                (np.array(texts, object), np.ones(len(texts), np.int64))]

    def _piece(self, raw: bytes, a: list[int], b: list[int]) -> tuple:
        """The numbers of ids of A, ids of B and groups, and 1 if the bytes differ; linked pairs;
        the groups as text."""
        a_tokens, b_tokens = [self.a_bytes[k] for k in a], [self.b_bytes[k] for k in b]
        if b"".join(a_tokens) != raw or b"".join(b_tokens) != raw:
            return (0, 0, 0, 1), [], b""
        groups, links = align(a, list(accumulate(map(len, a_tokens))), b, list(accumulate(map(len, b_tokens))))
        wide = len(self.b_bytes)
        return (len(a), len(b), len(groups), 0), [x * wide + y for x, y in links], ";".join(groups).encode()

    def align_texts(self, texts: pa.Array) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """Per text the numbers of A's ids, B's ids and groups; the digest of its groups; and its
        linked pairs, as A's id times B's size plus B's id."""
        spaced = [" " + t if t else "" for t in texts.to_pylist()]
        apart = {k: self._piece(t.encode(), self.a.encode(t, add_special_tokens=False).ids, self.b.encode(t[1:]))
                 for k, t in enumerate(spaced) if self.odd.search(t)}
        data, at = buffer(pa.array(["" if k in apart else t for k, t in enumerate(spaced)], pa.large_string()))
        begin, hashes = hashed_pieces(data, at, False)
        place = self.book.find(data, begin, hashes)
        numbers, links, groups = self.book.columns
        first = np.searchsorted(begin, at)
        so_far = np.zeros((len(place) + 1, 4), np.int64)
        np.cumsum(numbers.take(place)[0].reshape(-1, 4), axis=0, out=so_far[1:])
        sums = so_far[first[1:]] - so_far[first[:-1]]
        pairs, stop = links.take(place)
        linked = np.split(pairs, stop[first[1:-1]])
        named, digests = groups.take(place)[0], []
        for k, (i, j, differs) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), sums[:, 3].tolist())):
            listed = b";".join(named[i:j].tolist())
            if k in apart:
                sums[k], linked[k], listed = apart[k][0], np.array(apart[k][1], np.int64), apart[k][2]
            elif differs:
                sums[k], linked[k], listed = 0, pairs[:0], b""
            digests.append(hashlib.sha256(listed).hexdigest() if listed else "")
        return sums[:, :3], digests, linked


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each worker process, so that it goes on remembering from task to task."""
    return Aligner(byte_file, piece_file)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), 4 * n, "zstd"), "<i4")


def _blocks(byte_file: str, piece_file: str, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tool, block, held, size = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32, [], 0

        def closed() -> pa.RecordBatch:
            doc_ids, sums, digests, n_pairs, pairs, times = zip(*held)
            sums, times = np.concatenate(sums), np.concatenate(times)
            each, at = np.unique(np.concatenate(pairs), return_inverse=True)
            row = {"block": block, "doc_id": sum(doc_ids, []), "n_a": sums[:, 0], "n_b": sums[:, 1],
                   "n_groups": sums[:, 2], "groups_sha256": sum(digests, []),
                   "n_pairs": np.concatenate(n_pairs), "at": _packed(np.diff(at, prepend=0)),
                   "times": _packed(times), "pairs": each,
                   "links": np.bincount(at, times, len(each)).astype(np.int64)}
            kinds = {"block": pa.int64(), "at": pa.binary(), "times": pa.binary(),
                     "groups_sha256": pa.list_(pa.string())}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kinds.get(k, pa.list_(pa.int64()))) for k, v in row.items()], names=list(row))

        for batch in slices(batches, "text", 1 << 20):
            sums, digests, linked = tool.align_texts(batch.column("text"))
            # Distinct pairs of each text, with how often it links them.
            text = np.repeat(np.arange(len(linked)), [len(x) for x in linked])
            wide = len(tool.a_bytes) * len(tool.b_bytes)
            key, times = np.unique(text * wide + np.concatenate(linked), return_counts=True)
            held.append((batch.column("doc_id").to_pylist(), sums, digests,
                         np.bincount(key // wide, minlength=len(linked)), key % wide, times))
            size += batch.column("text").nbytes
            if size >= block_bytes:
                yield closed()
                block, held, size = block + 1, [], 0
        if held:
            yield closed()

    return run


def _summed(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links of highest count and the sum of their counts, given the counts of all
    pairs of its block."""
    at = counts.column("at").to_numpy()
    count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    count[at], best[at] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    out = []
    for r in range(blocks.num_rows):
        row = {k: blocks.column(k)[r] for k in blocks.column_names}
        stop = np.concatenate([[0], np.cumsum(row["n_pairs"].values.to_numpy())])
        pair = np.cumsum(_unpacked(row["at"], stop[-1]))
        times = _unpacked(row["times"], stop[-1]).astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times, times * best[pair], times * count[pair])]
        out.append(pa.table({k: row[k].values for k in ("doc_id", "n_a", "n_b", "n_groups")}
                            | {k: x[stop[1:]] - x[stop[:-1]] for k, x in zip(("n_links", "n_best", "count_sum"), sums)}
                            | {"groups_sha256": row["groups_sha256"].values}))
    return pa.concat_tables(out)


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str,
                     block_bytes: int = 8 << 20) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B) in
    every whole ``text``, with a blank before it.

    Columns: doc_id, n_a, n_b (ids), n_groups (stretches between common ends), n_links (pairs of an
    id of A and one of B that share bytes), n_best (links whose pair is linked as often, in all
    texts, as any with the same id of B), count_sum (over the links, how often all texts link their
    pair), groups_sha256 (of ``a1,a2|b1;a3|b2``, the ids of each group).

    Special tokens inside texts are plain text. A null or empty text, or one that a tokenizer
    doesn't give back byte by byte, has no tokens: zeros and an empty digest. Rows with a null or a
    repeated doc_id each get their row; other columns play no part.
    """
    blocks = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks(byte_file, piece_file, block_bytes), _BLOCK), "aligned-blocks")
    n_b = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    linked = (blocks.select(F.explode(F.arrays_zip("pairs", "links")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.links").alias("count")))
    linked = materialize(linked, "pair-counts")
    most = linked.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("count").alias("most"))
    rated = linked.withColumn("b", F.col("pair") % n_b).join(most, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(rated, "pair").select(
        F.col("block").alias("asking"), "at", "count", "best")
    found = materialize(blocks.drop("pairs", "links").groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(
        _summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                 "count_sum long, groups_sha256 string"), "aligned-texts")
    discard(blocks, linked)
    return found


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens of two public vocabularies, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
