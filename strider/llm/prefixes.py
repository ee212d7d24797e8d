"""The prefix trie of conversations: which of them begin with the same turns, and what keeping
each shared beginning once saves.

The trie is built by van Emde Boas's recursion on its height. Every sequence of turns is cut at
half of the height, and the part above the cut gets a name. The upper trie and, below each name,
the lower forests are then built side by side in the same way. On the way back, what the lower
forests hold is grafted to all depths above their cut.

Cuts down to ``PIECE`` turns are made between rows of a table, so that no conversation has to fit
in a task. Below that, the recursion runs over arrays that hold many conversations at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strider.operators.ordering import index_within
from strider.session import discard, materialize

PIECE = 64
_NAME = ["a", "b"]  # a prefix's name: two 64-bit numbers
_SUMS = ["leaves", "saved"]


def names(turns: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Names of all prefixes of many sequences, one in each row of ``turns``, whose width is a
    power of two. ``above`` names what stands before each row."""
    half = turns.shape[1] // 2
    if not half:
        return turns ^ above[:, None]
    cut = above ^ np.bitwise_xor.reduce(turns[:, :half], axis=1)
    return np.hstack([names(turns[:, :half], above), names(turns[:, half:], cut)])


def totals(own: np.ndarray) -> np.ndarray:
    """For each place of many sequences the sum from there to the sequence's end."""
    half = own.shape[1] // 2
    if not half:
        return own
    upper, lower = totals(own[:, :half]), totals(own[:, half:])
    return np.hstack([upper + lower[:, :1], lower])


def _grafted(pieces: DataFrame, values: list[str], merge, combine, upward: bool) -> DataFrame:
    """For the pieces of conversations that have several: ``values`` of all earlier pieces (with
    ``upward``, of all later ones), merged. Each round halves the height of the blocks in which
    one half receives what the other holds."""
    keys = ["conv_id", "piece"]
    several = pieces.where("piece > 0").select("conv_id").distinct()
    held = materialize(pieces.select(*keys, *values).join(several, "conv_id", "left_semi"), "pieces")
    found = held.select(*keys, *[F.lit(0).cast("long").alias(v) for v in values])
    height = 1 << int(held.agg(F.max("piece")).first()[0] or 0).bit_length()
    while height > 1:
        block, lower = F.floor(F.col("piece") / height), F.col("piece") % height >= height // 2
        given = (held.where(lower if upward else ~lower).groupBy("conv_id", block.alias("block"))
                 .agg(*[merge(v).alias(f"new_{v}") for v in values]))
        takes = ~lower if upward else lower
        found = (found.withColumn("block", F.when(takes, block)).join(given, ["conv_id", "block"], "left")
                 .select(*keys, *[combine(F.col(v), F.coalesce(f"new_{v}", F.lit(0))).alias(v)
                                  for v in values]))
        height //= 2
    return found


def _width(sizes: np.ndarray) -> int:
    return 1 << int(max(sizes.max(initial=1) - 1, 0)).bit_length()


def _matrix(rows: np.ndarray, places: np.ndarray, values: np.ndarray, shape: tuple) -> np.ndarray:
    out = np.zeros(shape, values.dtype)
    out[rows, places] = values
    return out


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """A list column's sizes, the row of each entry, and the entries."""
    lists = batch.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    return sizes, np.repeat(np.arange(len(sizes)), sizes), lists.flatten()


def _name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, row, turns = _flat(batch, "turns")
        depth = turns.field("depth").to_numpy()
        at = depth % PIECE
        columns = {"conv_id": batch.column("conv_id").take(pa.array(row)), "depth": pa.array(depth),
                   "bytes": turns.field("bytes")}
        for k in _NAME:
            above = batch.column(f"above_{k}").to_numpy()
            name = names(_matrix(row, at, turns.field(k).to_numpy(), (len(sizes), _width(sizes))), above)
            columns[k] = pa.array(name[row, at])
            columns[f"parent_{k}"] = pa.array(np.where(at > 0, name[row, at - 1], above[row]))
        yield pa.RecordBatch.from_pydict(columns)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, row, prefixes = _flat(batch, "prefixes")
        at = prefixes.field("depth").to_numpy() % PIECE
        _, own_row, own = _flat(batch, "own")
        own_at = own.field("depth").to_numpy() % PIECE
        columns = {k: prefixes.field(k) for k in _NAME}
        for k in _SUMS:
            held = _matrix(own_row, own_at, own.field(k).to_numpy(), (len(sizes), _width(sizes)))
            columns[k] = pa.array((totals(held) + batch.column(f"below_{k}").to_numpy()[:, None])[row, at])
        yield pa.RecordBatch.from_pydict(columns)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by name and conversation: each name's conversations as comma-joined texts,
    a text for each batch that holds some."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, conv = (batch.column(k).to_numpy() for k in (*_NAME, "conv_id"))
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        ends = [*first[1:].tolist(), len(a)]
        texts = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(first.tolist(), ends)]
        yield pa.RecordBatch.from_arrays([*[batch.column(k).take(pa.array(first)) for k in (*_NAME, "conv_id")],
                                          pa.array(texts)], names=[*_NAME, "first", "listed"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each name's texts, joined by commas; rows are sorted by name and place."""
    name, digest = None, None
    for batch in batches:
        done = []
        for a, b, text in zip(*(batch.column(k).to_pylist() for k in (*_NAME, "listed"))):
            if (a, b) == name:
                digest.update(b"," + text.encode())
                continue
            if name:
                done.append((*name, digest.hexdigest()))
            name, digest = (a, b), hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names=[*_NAME, "ends_sha256"])
    if name:
        yield pa.RecordBatch.from_pydict({"a": [name[0]], "b": [name[1]], "ends_sha256": [digest.hexdigest()]})


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per prefix at which conversations end, the SHA-256 of their ascending ids. A name's ids are
    turned to text by as many tasks as hold them; one task then only hashes the texts."""
    n = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *_NAME)).alias("last"))
    return (last.select("last.a", "last.b", "conv_id")
            .repartitionByRange(n, *_NAME, "conv_id").sortWithinPartitions(*_NAME, "conv_id")
            .mapInArrow(_listed, "a long, b long, first long, listed string")
            .repartition(n, *_NAME).sortWithinPartitions(*_NAME, "first")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations.

    ``turns`` holds conv_id, turn, role and text. A conversation's turns are ordered by ``turn``,
    null first, and where that ties by role and a digest of the text. A null role or text is an
    empty one; rows without conv_id are left out; repeated rows are turns of their own. Other
    columns play no part. ``conversations`` may name, in a column conv_id, conversations that have
    no turns. Without any conversation the result is empty.

    Columns: conv_id (the smallest id among those that begin so), depth (turns in the beginning; 0
    for the root), parent_conv_id (null for the root), n_convs, n_children, n_leaves (beginnings
    below it, itself included, that none goes on from), saved_tokens (bytes of last texts that are
    kept once instead of n_convs times, summed over the same beginnings), ends_sha256 (of the ids
    of the conversations that end there, ascending and joined by commas).
    """
    role, text = (F.coalesce(F.col(k).cast("string"), F.lit("")) for k in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    ranked = index_within(said, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role").asc(),
                                              F.col("digest").asc()], "at")
    ids = said.select("conv_id") if conversations is None else conversations.where(
        "conv_id is not null").select(F.col("conv_id").cast("long")).unionByName(said.select("conv_id"))
    sequences = (ranked.select("conv_id", (F.col("at") + 1).alias("depth"), "digest", "bytes")
                 .unionByName(ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"),
                                                    F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("bytes"))))
    piece = F.floor(F.col("depth") / PIECE).alias("piece")
    hashed = sequences.select("conv_id", "depth", piece, "bytes", *[
        F.xxhash64(F.lit(k), "depth", "digest").alias(k) for k in _NAME])
    pieces = materialize(hashed.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("depth", *_NAME, "bytes"))).alias("turns"),
        *[F.bit_xor(k).alias(k) for k in _NAME]), "turn-pieces")
    above = _grafted(pieces, _NAME, F.bit_xor, _xor, upward=False)
    prefixes = materialize(
        pieces.drop(*_NAME).join(above, ["conv_id", "piece"], "left")
        .select("conv_id", "turns", *[F.coalesce(k, F.lit(0)).alias(f"above_{k}") for k in _NAME])
        .mapInArrow(_name_all, "conv_id long, depth long, bytes long, a long, parent_a long, b long, "
                               "parent_b long"), "prefixes")

    parent = [f"parent_{k}" for k in _NAME]
    nodes = materialize(prefixes.groupBy("depth", *_NAME, *parent).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")),
        "trie-nodes")
    children = nodes.groupBy(*[F.col(f"parent_{k}").alias(k) for k in _NAME]).agg(
        F.count("*").alias("n_children"))
    known = materialize(nodes.join(children, _NAME, "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    # Each node's own numbers stand in its smallest conversation; that one's totals from a depth on,
    # added up over all who begin so, are those of the node's subtree.
    own = (known.select("conv_id", piece, "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
           .groupBy("conv_id", "piece").agg(F.collect_list(F.struct("depth", *_SUMS)).alias("own"),
                                            *[F.sum(k).alias(k) for k in _SUMS]))
    own = materialize(own, "own-totals")
    below = _grafted(prefixes.select("conv_id", piece).distinct().join(own, ["conv_id", "piece"], "left")
                     .fillna(0, _SUMS), _SUMS, F.sum, lambda a, b: a + b, upward=True)
    nothing = F.array().cast(own.schema["own"].dataType)
    summed = (prefixes.groupBy("conv_id", piece)
              .agg(F.array_sort(F.collect_list(F.struct("depth", *_NAME))).alias("prefixes"))
              .join(own.drop(*_SUMS), ["conv_id", "piece"], "left").join(below, ["conv_id", "piece"], "left")
              .select("prefixes", F.coalesce("own", nothing).alias("own"),
                      *[F.coalesce(k, F.lit(0)).alias(f"below_{k}") for k in _SUMS])
              .mapInArrow(_add_up, "a long, b long, leaves long, saved long")
              .groupBy(*_NAME).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.select(*[F.col(k).alias(f"parent_{k}") for k in _NAME],
                           F.col("conv_id").alias("parent_conv_id"))
    found = materialize(
        known.join(parents, parent, "left").join(summed, _NAME).join(_end_digests(prefixes), _NAME, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")), "trie")
    discard(pieces, prefixes, nodes, known, own)
    return found
