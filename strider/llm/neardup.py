"""Exact Jaccard join of documents on word shingles, by prefixes of token combinations.

A document's shingles are put in one global order, rare ones first. Two documents that are
similar enough must then share shingles near the front: of each set's first e + 2, where e is
how many it may lack in its partner, they share either one or two. A shingle that few groups
of documents hold is indexed alone. A frequent one counts only in pairs: documents meet where
they share two of them. That is why the prefix is one longer than single shingles would need.

The join keeps no list of copies. Equal sets are one node. Nodes that share much of their
prefix with one partner are checked against it first, and what is found equal enough forms
groups. After that only pairs between different groups are left to check, and all of them are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm import tally
from strider.llm.components import components
from strider.llm.text import BLANKS, buffer, mix, shingles, slices, words
from strider.session import discard, materialize

#: A token that more groups than this hold is crowded; as many of a node's crowded ones are compared.
_CROWD = 64
_SETS = "doc_id long, row long, node long, n_shingles long, " + tally.SCHEMA


def _each_set(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    data, at = buffer(texts)
    hashes, first = words(data, at, BLANKS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(shingles(hashes[a:b], size))


def _describe(size: int):
    """Per document the set's fingerprint and size, and at last the task's shingle counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tally.SIZE, np.int64)
        for batch in slices(batches, "text"):
            node, n, seen = [], [], []
            for s in _each_set(batch.column("text"), size):
                node.append(int(mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)) if len(s) else None)
                n.append(len(s))
                seen.append((s & np.uint64(tally.SIZE - 1)).astype(np.int32))
            counts += np.bincount(np.concatenate(seen), minlength=tally.SIZE)
            none = pa.nulls(len(n), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"),
                 pa.array(node, pa.uint64()).view(pa.int64()), pa.array(n, pa.int64()), none,
                 pa.nulls(len(n), pa.binary())],
                names=["doc_id", "row", "node", "n_shingles", "slice", "counts"])
        if counts.any():
            own = tally.rows(counts)
            none = pa.nulls(own.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, none, *own.columns],
                names=["doc_id", "row", "node", "n_shingles", "slice", "counts"])

    return run


def _prefixes(size: int, percent: int, classes):
    """Per document its first shingles in the global order: frequency class, then hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = classes.value
        for batch in slices(batches, "text"):
            nodes, tokens, counts = [], [], []
            for s in _each_set(batch.column("text"), size):
                if not len(s):
                    continue
                rarity = kind[s & np.uint64(tally.SIZE - 1)].astype(np.uint64)
                key = np.sort(rarity << np.uint64(59) | s >> np.uint64(5))
                first = key[:len(s) * (100 - percent) // 100 + 2]
                nodes.append(int(mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
                tokens.append(first)
                counts.append(len(first))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.uint64), counts).view(np.int64))],
                    names=["token", "node"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and node, those whose token more than one node holds, once."""
    held: pa.RecordBatch | None = None  # the last row, and whether its token was seen before
    again = False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        token, node = (batch.column(k).to_numpy() for k in (0, 1))
        same = token[1:] == token[:-1]
        fresh = np.append(True, ~same | (node[1:] != node[:-1]))
        batch, token = batch.filter(pa.array(fresh)), token[fresh]
        same = token[1:] == token[:-1]
        keep = np.append(again, same) | np.append(same, False)
        again, held = bool(keep[-1]) and (len(token) > 1 and bool(same[-1]) or len(token) == 1 and again), batch.slice(len(token) - 1)
        yield batch.filter(pa.array(np.append(keep[:-1], False)))
    if held is not None and again:
        yield held


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    """How many prefix shingles similar sets of sizes n and m share at least. Beyond their
    prefixes they can share no more than what follows the prefix that ends first."""
    large = F.greatest(n, m)
    after = F.greatest(large - F.floor(large * (100 - percent) / 100) - 2, F.lit(0))
    return (n + m) * percent / (100 + percent) - after - F.lit(1e-6)


def _promising(entries: DataFrame, percent: int) -> DataFrame:
    """Index entries (token, node, n, component) that can still lead to a link between two
    groups: another group holds the token, and the node has as many such tokens as it must
    share with any set of a size found there."""
    tokens = entries.groupBy("token").agg(
        F.count_distinct("component").alias("groups"), F.min("n").alias("low"), F.max("n").alias("high")
    ).where("groups > 1")
    there = entries.select("token", "node", "n", "component").join(tokens, "token")
    n = F.col("n")
    # The number needed is smallest at either end of the admissible sizes.
    low = F.greatest(F.col("low"), F.floor(n * percent / 100))
    high = F.least(F.col("high"), F.ceil(n * 100 / percent))
    return (there.join(there.groupBy("node").agg(F.count("*").alias("held")), "node")
            .where(F.col("held") + 1 >= F.least(_least_shared(n, low, percent),
                                                _least_shared(n, high, percent)))
            .select("token", "node", "n", "component", "groups"))


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                left, right = (_each_set(batch.column(c), size) for c in ("text_a", "text_b"))
                keep = []
                for x, y in zip(left, right):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verify(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int,
            percent: int) -> DataFrame:
    """Those of the node pairs (a, b) whose texts are similar enough, as a written table."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(nodes.join(ends, "node").select("node", "row"), "wanted")
    # A fixed-size filter keeps most other texts out of the shuffle; the join is exact.
    maybe = docs.sparkSession.sparkContext.broadcast(
        tally.total(tally.of_hashes(wanted, "row"), lambda counts: np.packbits(counts > 0)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(maybe.value).view(bool)
        for batch in batches:
            at = batch.column("row").to_numpy() & (tally.SIZE - 1)
            yield batch.filter(pa.array(bits[at]))

    some = docs.mapInArrow(candidates, docs.schema)
    texts = materialize(some.join(wanted, "row").select("node", "text"), "candidate-texts")
    found = materialize(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_similar(size, percent), "a long, b long"), "similar")
    discard(wanted, texts)
    maybe.destroy()
    return found


def _row_key() -> Column:
    """The same for rows alike in doc_id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _groups(docs: DataFrame, words_each: int, percent: int, frequent: int) -> DataFrame:
    """Per document row, doc_id, n_shingles and its group, null without shingles."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", _row_key().alias("row"))
    described = materialize(docs.mapInArrow(_describe(words_each), _SETS), "shingle-sets")
    sets = described.where("slice is null")
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n"))

    usual = (sets.agg(F.sum("n_shingles")).first()[0] or 0) / tally.SIZE

    def rarity(counts: np.ndarray) -> np.ndarray:
        above = np.maximum(counts - usual, 0) / (4 * np.sqrt(usual) + 4)
        return np.minimum(np.ceil(np.log2(np.maximum(above, 1))), 15).astype(np.uint8)

    classes = spark.sparkContext.broadcast(tally.total(described.where("slice is not null"), rarity))
    index = materialize(
        docs.mapInArrow(_prefixes(words_each, percent, classes), "token long, node long")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "token")
        .sortWithinPartitions("token", "node").mapInArrow(_shared, "token long, node long"),
        "prefix-index")

    # First each node against a few partners with which it shares most of its prefix. The best
    # is the most typical text, whose tokens stand in most others: in a family of copies with
    # different edits that is the original, to which all are similar, though not to each other.
    typical = (index.join(index.groupBy("token").agg(F.count("*").alias("held")), "token")
               .groupBy("node").agg(F.sum("held").alias("held")).join(nodes.select("node", "n"), "node")
               .select("node", "n", (F.col("held") / F.col("n")).alias("typical")))
    ranked = materialize(index.join(typical, "node"), "typical-index")
    hubs = ranked.groupBy("token").agg(F.array(
        F.max_by("node", F.struct("typical", "node")), F.min("node"),
        F.min_by("node", F.xxhash64("node"))).alias("hubs"))
    likely = (ranked.join(hubs, "token").select("node", "n", F.posexplode("hubs").alias("kind", "b"))
              .where("node != b").groupBy("node", "n", "kind", "b").count()
              .where(F.col("count") * 400 >= F.col("n") * (100 - percent))
              .groupBy("node", "kind").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
              .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct())
    links = _verify(docs, nodes, materialize(likely, "likely-pairs"), words_each, percent)
    groups = components(links)

    # Then every pair of nodes that meet in the index and aren't in one group yet.
    entries = materialize(
        index.join(groups, "node", "left").join(nodes.select("node", "n"), "node")
        .select("token", "node", "n", F.coalesce("component", "node").alias("component")),
        "grouped-index")
    open_entries = materialize(_promising(_promising(entries, percent), percent), "open-index")
    often = F.col("groups") > frequent
    crowded = (F.col("groups") > _CROWD) & ~often
    held = open_entries.groupBy("node").agg(
        F.array_sort(F.collect_list(F.when(often, F.col("token")))).alias("t"), F.count_if(often).alias("n_frequent"),
        F.slice(F.array_sort(F.collect_list(F.when(crowded, F.col("token")))), 1, _CROWD).alias("near"),
        F.count_if(crowded).alias("n_crowded"), F.count_if(~often & ~crowded).alias("n_rare"))
    named = ["node", "n", "component", "n_frequent"]
    entries_of = open_entries.join(held, "node")
    single = entries_of.where(~often).select(
        "token", *named, F.lit(1).alias("alone"), F.when(crowded, F.struct("near", "n_crowded", "n_rare")).alias("crowd"))
    pairwise = (entries_of.where(often)
                .select(*named, F.col("token").alias("x"),
                        F.explode(F.filter("t", lambda y: y > F.col("token"))).alias("y"))
                .select(F.xxhash64("x", "y").alias("token"), *named, F.lit(0).alias("alone")))
    meet = single.unionByName(pairwise, allowMissingColumns=True)
    other = meet.select("token", *[F.col(c).alias(f"{c}_b") for c in [*named, "crowd"]])
    # Nodes that share many crowded tokens would meet at each. They meet at the first one only, which
    # counts for all that they can share.
    common = F.array_intersect("crowd.near", "crowd_b.near")
    beyond = F.least(*[F.col(f"{c}.n_crowded") - F.size(f"{c}.near") for c in ("crowd", "crowd_b")])
    shared = F.size(common) + beyond
    least = _least_shared(F.col("n"), F.col("n_b"), percent)
    once = F.col("crowd").isNull() | (
        (F.coalesce(F.array_min(common), F.col("token_a")) >= F.col("token_a"))
        & (shared + F.least("crowd.n_rare", "crowd_b.n_rare") + F.least("n_frequent", "n_frequent_b") >= least))
    rest = (meet.withColumnRenamed("token", "token_a").join(other, (F.col("token_a") == F.col("token")) & (F.col("component") < F.col("component_b"))
                      & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")) & once)
            .groupBy(F.col("node").alias("a"), F.col("node_b").alias("b"))
            .agg(F.sum(F.when(F.col("crowd").isNull(), F.col("alone")).otherwise(shared)).alias("alone"),
                 *[F.first(c).alias(c) for c in ("n", "n_b", "n_frequent", "n_frequent_b")])
            .where(F.col("alone") + F.least("n_frequent", "n_frequent_b") >= least)
            .select("a", "b"))
    more = _verify(docs, nodes, materialize(rest, "open-pairs"), words_each, percent)
    groups = components(links.unionByName(more))
    discard(index, ranked, entries, open_entries)
    classes.destroy()

    return sets.join(groups, "node", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80,
                    frequent: int = 1000) -> DataFrame:
    """Group documents linked by Jaccard similarity of at least ``percent`` on shingles of
    ``words_each`` words, directly or through others.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group. Words are
    runs of anything but ASCII blanks; A-Z counts as a-z. A text of fewer words is one shingle.
    A null or blank text has none, and is a group of its own. Equal texts always meet. Rows
    that share a doc_id each get their row. A null id stays null and never names a group unless
    all its members have none. Other columns play no part. ``frequent`` sets from how many
    groups on a shingle is indexed in pairs; it changes the cost, never the result.
    """
    named = _groups(docs, words_each, percent, frequent)
    least = named.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80,
                frequent: int = 1000) -> DataFrame:
    """One document, with all its columns, of each group that ``near_duplicates`` finds: the one
    with the smallest doc_id. Rows alike in doc_id and text count as one document. Texts
    without words stay, once for each id."""
    named = _groups(docs, words_each, percent, frequent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    keep = (named.where("component is not null").groupBy("component")
            .agg(F.min_by("row", order).alias("__row")).select("__row")
            .unionByName(named.where("component is null").select(F.col("row").alias("__row")).distinct()))
    return (docs.withColumn("__row", _row_key()).join(keep, "__row").dropDuplicates(["__row"])
            .select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents grouped by near-equal text."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
