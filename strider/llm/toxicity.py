"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

Every character n-gram of a word has a small vector. A passage's vector is their mean, and a
softmax on it tells toxic from other passages. A text scores as its worst passage, however long
it is. Vectors and softmax are trained together in numpy.
A misspelt or inflected word never seen before still shares most n-grams with the word it
comes from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.bags import Adam, Bags, Grams, logistic
from strider.llm.text import slices

_LETTERS = np.arange(256)
_LETTERS[65:91] = _LETTERS[97:123]
_GRAMS = Grams(_LETTERS, bytes(c for c in range(128) if not chr(c).isalnum()), sizes=(4, 5))
_WIDTH = 24


@dataclass
class ToxicityModel:
    """The trained vectors folded into one weight for each n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic(_GRAMS.peaks(texts, self.weights, _WIDTH) + self.bias)


def _fit(bags: Bags, toxic: np.ndarray, share: float, scale: float, rounds: int,
         size: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together. ``share`` is the toxic share to expect in use."""
    draw = np.random.default_rng(seed)
    vectors = Adam(np.zeros((size, _GRAMS.buckets), np.float32), 0.02)
    softmax = Adam(draw.normal(0, 0.5, (size, 2)), 0.02)
    bias = Adam(np.log([1 - share, share]), 0.02)
    target = np.eye(2)[toxic]
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    batches = max(-(-len(toxic) // 250), min(20, -(-len(toxic) // 10)))
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(len(toxic)), batches):
            place, bucket, part = bags.take(rows)
            mean = np.stack([np.bincount(place, v[bucket] * part, len(rows))
                             for v in vectors.value], 1) * scale
            out = mean @ softmax.value + bias.value
            out = np.exp(out - out.max(1, keepdims=True))
            error = (out / out.sum(1, keepdims=True) - target[rows]) * weight[rows, None] / len(rows)
            back = error @ softmax.value.T * scale
            softmax.move(mean.T @ error)
            bias.move(error.sum(0))
            vectors.move(np.stack([np.bincount(bucket, back[place, k] * part, _GRAMS.buckets)
                                   for k in range(size)]).astype(np.float32))
    to_toxic = softmax.value[:, 1] - softmax.value[:, 0]
    return ToxicityModel((to_toxic @ vectors.value * scale).astype(np.float32),
                         float(bias.value[1] - bias.value[0]))


def train(texts: list[str], toxic: np.ndarray, share: float, least_texts: int = 8,
          rounds: int = 2) -> ToxicityModel:
    """Train on labelled texts. Labels hold for whole texts, but a few words make a text toxic.
    So a first model of whole texts points out each text's worst stretches, and further models
    learn from these alone: of a toxic text the worst, of others the worst few.
    N-grams of fewer than ``least_texts`` texts keep a zero vector at first: they could only be
    learnt by heart."""
    bags = Bags([_GRAMS.bag(t) for t in texts])
    bags.share[np.bincount(bags.bucket, minlength=_GRAMS.buckets)[bags.bucket] < least_texts] = 0
    model = _fit(bags, toxic, share, scale=40.0, rounds=4)
    pool: list[tuple] = []
    for _ in range(rounds):
        worst = [_GRAMS.peak_bags(t, model.weights, _WIDTH, 1 if y else 5)
                 for t, y in zip(texts, toxic)]
        pool += [b for found, y in zip(worst, toxic) if not y for b in found]
        hits = [b for found, y in zip(worst, toxic) if y for b in found]
        model = _fit(Bags(pool + hits), np.repeat([0, 1], [len(pool), len(hits)]), share,
                     scale=4.0, rounds=6)
    return model


def fit(docs: DataFrame, labels: DataFrame, most_each: int = 1500) -> ToxicityModel:
    """Train on labelled documents: of either class at most ``most_each``, chosen by a hash of
    their id. Rows with a null id, text or label aren't used. Where one class is missing,
    every score is the share of toxic labels."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).distinct()
    count = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = count.get(1, 0) / max(sum(count.values()), 1)
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(most_each) for k in (0, 1)]
    rows = (docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("text", "toxic").collect()) if len(count) == 2 else []
    toxic = np.array([r.toxic for r in rows], int)
    if len(set(toxic)) < 2:
        odds = min(max(share, 1e-12), 1 - 1e-12)
        return ToxicityModel(np.zeros(_GRAMS.buckets, np.float32), float(np.log(odds / (1 - odds))))
    return train([r.text for r in rows], toxic, share)


def scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every document. A null or empty text gets the
    score of a text without words; null and repeated ids keep their rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.score(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model trained on labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return scores(docs, fit(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
