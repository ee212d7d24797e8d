"""Near-equal embeddings: random-hyperplane hashing, exact cosine check, components.

A vector's code in one table is the sides of some random planes it lies on. Vectors that share
a code in any table are compared in double precision. Equal vectors are one node that counts
as often as it occurs. A bucket yields counts and one root per node, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.components import components
from strider.session import discard, materialize


def _plan(n: int, least: float, recall: float, per_bucket: int) -> tuple[int, int]:
    """Planes per table, so that buckets keep their size whatever ``n``, and tables enough to
    find a pair at the threshold with probability ``recall``."""
    planes = max(4, ceil(log2(max(n / per_bucket, 1))))
    meet = (1 - acos(least) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - meet))


def _scaled(x: np.ndarray) -> np.ndarray:
    """The vectors with largest component 1, so that sums of products neither overflow nor vanish."""
    return x / np.abs(x).max(1, keepdims=True)


def _codes(planes: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 2000):
                batch = whole.slice(low, 2000)
                vectors = batch.column("vector").to_pylist()
                codes = np.zeros((len(vectors), tables), np.int64)
                sizes = np.array([len(v) for v in vectors])
                for size in np.unique(sizes):  # other lengths are other spaces
                    rows = np.flatnonzero(sizes == size)
                    sides = np.random.default_rng([seed, size]).normal(size=(size, planes * tables))
                    bits = _scaled(np.array([vectors[k] for k in rows])) @ sides > 0
                    codes[rows] = bits.reshape(-1, tables, planes) @ (1 << np.arange(planes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), batch.column("vector"),
                     pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    names=["node", "copies", "vector", "codes"])

    return run


def _roots(near: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The least node of each row's component in one bucket."""
    root, left = node.copy(), near.any(1)
    while left.any():
        reach = np.zeros(len(node), bool)
        edge = np.array([np.argmax(left)])
        while len(edge):
            reach[edge] = True
            edge = np.flatnonzero(near[edge].any(0) & ~reach)
        root[reach] = node[reach].min()
        left &= ~reach
    return root


def _compare(rows: list[dict], least: float) -> pa.RecordBatch:
    """Links within one bucket, or between two blocks of a large one. A pair counts in the
    first table in which it meets."""
    table, block_a, block_b = rows[0]["table"], rows[0]["block_a"], rows[0]["block_b"]
    x = _scaled(np.array([r["vector"] for r in rows], np.float64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    node, copies = (np.array([r[k] for r in rows], np.int64) for k in ("node", "copies"))
    block = np.array([r["block"] for r in rows])
    codes = np.array([r["codes"][:table] for r in rows], np.int64).reshape(len(rows), table)
    near = np.zeros((len(rows), len(rows)), bool)
    count = np.zeros(len(rows), np.int64)
    for low in range(0, len(rows), 256):
        part = slice(low, low + 256)
        found = x[part] @ x.T >= least
        found &= node[part, None] != node
        if block_a != block_b:
            found &= block[part, None] != block
        near[part] = found
        for k in range(table if found.any() else 0):
            found &= codes[part, None, k] != codes[:, k]
        count[part] = found @ copies
    keep = near.any(1)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[keep]), pa.array(_roots(near, node)[keep]), pa.array(count[keep])],
        names=["node", "root", "links"])


def _buckets(least: float):
    """Rows come sorted by bucket; each bucket is compared once it is complete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                for row in whole.slice(low, 1000).to_pylist():
                    if rows and any(row[k] != rows[0][k] for k in _KEY):
                        if len(rows) > 1:
                            yield _compare(rows, least)
                        rows = []
                    rows.append(row)
        if len(rows) > 1:
            yield _compare(rows, least)

    return run


_KEY = ["table", "code", "width", "block_a", "block_b"]


def near_equal_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99,
                       per_bucket: int = 32, block: int = 1500, seed: int = 11) -> DataFrame:
    """Links between vectors of cosine at least ``least``, and what they connect.

    Takes vec_id and embedding. Returns for each row vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id it can reach) and kept (whether that is its
    own). A vector that is null, empty, all zeros, or holds a null or non-finite component
    links with nothing. So do vectors of different lengths. Repeated ids keep their rows; a
    null id never names a component of vectors with ids, and its row isn't kept.

    No pair below the threshold is linked. A pair right at it is found with probability
    ``recall``, closer ones more surely. Buckets over ``block`` nodes are split into blocks,
    and every two blocks meet in a task of their own, so a large group needs many tasks but
    never a large one.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = materialize(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .withColumn("node", F.when(finite & F.exists("vector", lambda x: x != 0), F.xxhash64("vector"))),
        "vectors")
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    planes, tables = _plan(nodes.count(), least, recall, per_bucket)
    coded = materialize(nodes.mapInArrow(
        _codes(planes, tables, seed),
        "node long, copies long, vector array<double>, codes array<long>"), "coded-vectors")
    entries = coded.select("*", F.size("vector").alias("width"), F.posexplode("codes").alias("table", "code"))
    large = (entries.groupBy("table", "code", "width").agg(F.ceil(F.count("*") / block).alias("blocks"))
             .where("blocks > 1"))
    # At most (rows x tables / block) buckets are large.
    placed = (entries.join(large, ["table", "code", "width"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.col("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("block_a", F.least("block", "other"))
              .withColumn("block_b", F.greatest("block", "other")).drop("blocks", "other"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        placed.repartition(n, *_KEY).sortWithinPartitions(*_KEY).mapInArrow(
            _buckets(least), "node long, root long, links long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left")
             .join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least_id = named.where("component is not null").groupBy("component").agg(
        F.min("vec_id").alias("component_id"))
    discard(coded)
    return named.join(least_id, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, grouped by cosine of at least 0.9."""
    return near_equal_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
