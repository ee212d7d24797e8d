"""Text quality without labels: overlapping rules vote, expectation-maximisation finds how far
each can be trusted, and a hashed linear scorer learns from the result.

Every rule says bad, good, or nothing where a text is too short for it. There are several kinds
of bad text, and at least two rules see each of them. The model holds, for good texts and for
each kind of bad ones, how often each rule says what. It is fitted to the counts of all vote
patterns over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.llm.bags import Adam, Bags, Grams, logistic
from strider.llm.text import BLANKS, PUNCTUATION, buffer, shingles, slices, words

#: What each rule measures, and from which share on it calls a text bad.
RULES = {
    "symbols among all characters": 0.05,
    "doubled punctuation marks per word": 0.3,
    "capitals among ASCII letters": 0.4,
    "words equal to the one before": 0.2,
    "words seen among the 1,024 before": 0.6,
    "word pairs seen among the 1,024 before": 0.4,
    "five-word runs seen before in the text": 0.4,
    "words without a letter or digit": 0.2,
}
_MIN_WORDS = 10
_GOOD, _BAD, _SILENT = 0, 1, 2

#: Bytes by kind: small letters and anything beyond ASCII, capitals, digits, else themselves.
_SHAPES = np.arange(256)
_SHAPES[list(range(97, 123)) + list(range(128, 256))] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48
_MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_GRAMS = Grams(_SHAPES, b"\n", sizes=(3, 4), bits=14)
_GAPS = 12
_BACK = 1 << _GAPS - 2  # looking back further would find ever more repeats in longer texts


def _class_share(data: np.ndarray, at: np.ndarray, chosen: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return np.diff(np.concatenate([[0], np.cumsum(table[data])])[at])


def _gaps(hashes: np.ndarray) -> np.ndarray:
    """For each word of a text, how many words back it stood last; 0 if not in the last ``_BACK``."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    gap = np.zeros(len(hashes), np.int64)
    gap[order[1:][same]] = (order[1:] - order[:-1])[same]
    gap[gap > _BACK] = 0
    return gap


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the share of its words by how far back each was seen last (none, 1, 2, up to
    4, up to 8, ...)."""
    out = np.zeros((len(first) - 1, _GAPS))
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            gap = _gaps(hashes[a:b])
            kind = np.where(gap > 0, np.ceil(np.log2(np.maximum(gap, 1))) + 1, 0).astype(int)
            out[k] = np.bincount(kind, minlength=_GAPS) / (b - a)
    return out


def _measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text its word count and the measures of ``RULES``."""
    data, at = buffer(texts)
    hashes, first = words(data, at, BLANKS)
    _, plain = words(data, at, PUNCTUATION)
    n = np.diff(first)
    small, large = (_class_share(data, at, bytes(range(k, k + 26))) for k in (97, 65))
    symbols = _class_share(data, at, b"#$%&*+<=>@[\\]^_`{|}~!")
    mark = np.zeros(len(data) + 1, np.int64)
    mark[2:] = (data[1:] == data[:-1]) & _MARKS[data[1:]]
    mark[at[:-1][np.diff(at) > 0] + 1] = 0  # a text's first character doubles none
    doubled = np.diff(np.cumsum(mark)[at])
    gaps, pairs, five = _repeats(hashes, first), np.zeros(len(n)), np.zeros(len(n))
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            pairs[k] = np.mean(_gaps(shingles(hashes[a:b], 2)) > 0)
            runs = shingles(hashes[a:b], 5)
            five[k] = 1 - len(np.unique(runs)) / len(runs)
    # Each word has at least one plain word, unless it is all punctuation.
    bare = np.maximum(n - np.diff(plain), 0)
    return n, np.stack([symbols / np.maximum(np.diff(at), 1), doubled / np.maximum(n, 1),
                        large / np.maximum(small + large, 1), gaps[:, 1], 1 - gaps[:, 0], pairs, five,
                        bare / np.maximum(n, 1)], 1)


def _votes(n: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Each text's votes as one number, a digit to base 3 for each rule."""
    limits = np.array(list(RULES.values()))
    vote = np.where(measures >= limits, _BAD, np.where(measures < limits / 2, _GOOD, _SILENT))
    vote[n < _MIN_WORDS] = _SILENT
    return vote @ 3 ** np.arange(len(limits))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation over vote patterns and their counts: for each pattern the
    probability that such a text is bad. A text on which no rule speaks takes the overall
    share.

    A mixture of good texts and one kind of bad texts for each rule. At first a text is bad if
    two rules say so, and then belongs to their kinds. What a rule says alone is settled by the
    estimates: it counts if the rule rarely speaks against texts that are otherwise good, and
    doesn't if it often does."""
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    says_bad, spoken = votes == _BAD, votes != _SILENT
    agree = says_bad.sum(1)
    belief = np.where((agree >= 2)[:, None], says_bad / np.maximum(agree, 1)[:, None], 0)
    belief = np.column_stack([agree < 2, belief])  # good, then the kinds
    expected = np.vstack([np.full(len(RULES), 0.01), np.where(np.eye(len(RULES)), 0.99, 0.01)])
    for _ in range(rounds):
        weight = counts[:, None] * belief
        rate = (weight.T @ says_bad + expected) / (weight.T @ spoken + 1)
        logs = (np.log(np.maximum(weight.sum(0), 1e-9)) + says_bad @ np.log(rate).T
                + (spoken & ~says_bad) @ np.log1p(-rate).T)
        belief = np.exp(logs - logs.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
    return 1 - belief[:, 0]


@dataclass
class QualityModel:
    """Weights of shape n-grams and of word repetitions, and the bias."""

    grams: np.ndarray
    gaps: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is good, 0 to 1."""
        gaps = _repeats(*words(*buffer(texts), BLANKS))
        return logistic(-(_GRAMS.means(texts, self.grams) + gaps @ self.gaps + self.bias))


def train(bags: Bags, gaps: np.ndarray, bad: np.ndarray, weight: np.ndarray, rounds: int = 30,
          seed: int = 7) -> QualityModel:
    """Logistic regression on the texts' n-gram bags and word repetitions, towards the
    probabilities ``bad``."""
    draw, scale = np.random.default_rng(seed), 10.0
    grams = Adam(np.zeros(_GRAMS.buckets), 0.02)
    repeats, bias = Adam(np.zeros(_GAPS), 0.02), Adam(np.zeros(1), 0.02)
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(len(bad)), -(-len(bad) // 100)):
            place, bucket, part = bags.take(rows)
            out = scale * (np.bincount(place, grams.value[bucket] * part, len(rows))
                           + gaps[rows] @ repeats.value) + bias.value
            error = (logistic(out) - bad[rows]) * weight[rows] / len(rows)
            grams.move(scale * np.bincount(bucket, error[place] * part, _GRAMS.buckets))
            repeats.move(scale * error @ gaps[rows])
            bias.move(error.sum(keepdims=True))
    return QualityModel(scale * grams.value, scale * repeats.value, float(bias.value[0]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        bags = [_GRAMS.bag(t.as_py()) for t in batch.column("text")]
        gaps = _repeats(*words(*buffer(batch.column("text")), BLANKS))
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in bags], pa.list_(pa.int32())),
             pa.array([s for _, s in bags], pa.list_(pa.float32())),
             pa.array(list(gaps), pa.list_(pa.float64())), batch.column("bad")],
            names=["bucket", "share", "gaps", "bad"])


def fit(docs: DataFrame, most_each: int = 1000) -> QualityModel:
    """Fit the rules' reliabilities to all documents, then the scorer to a bounded sample: at
    most ``most_each`` texts that the rules hold good and as many that they hold bad, chosen
    by a hash of the text. Only their features, of bounded size, leave the tasks. Without any texts
    every score is 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n, measures = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash"), pa.array(_votes(n, measures))],
                names=["text_hash", "pattern"])

    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))
    # Per pattern (at most 3 to the number of rules) its count and its first texts by hash.
    slim = hashed.mapInArrow(run, "text_hash long, pattern long").persist()
    found = slim.groupBy("pattern").count().orderBy("pattern").collect()
    if not found:
        slim.unpersist()
        return QualityModel(np.zeros(_GRAMS.buckets), np.zeros(_GAPS), 0.0)
    patterns, counts = (np.array([r[k] for r in found], np.int64) for k in (0, 1))
    bad = dict(zip(patterns.tolist(), fit_votes(patterns, counts).tolist()))
    belief = F.create_map(*[F.lit(x) for pair in bad.items() for x in pair])[F.col("pattern")]
    judged = slim.withColumn("bad", belief)
    sides = [judged.where(s).select("text_hash", "bad").distinct().orderBy("text_hash").limit(most_each)
             for s in ("bad < 0.5", "bad >= 0.5")]
    rows = (hashed.join(F.broadcast(sides[0].unionByName(sides[1])), "text_hash")
            .dropDuplicates(["text_hash"]).select("text", "bad")
            .mapInArrow(_features, "bucket array<int>, share array<float>, gaps array<double>, bad double")
            .toArrow())
    slim.unpersist()
    target, gaps = rows["bad"].to_numpy(), np.array(rows["gaps"].to_pylist()).reshape(-1, _GAPS)
    bags = Bags([(np.array(b.as_py(), np.int32), np.array(s.as_py(), np.float32))
                 for b, s in zip(rows["bucket"], rows["share"])])
    side = (target >= 0.5).astype(int)
    share = sum(c for p, c in zip(patterns.tolist(), counts.tolist()) if bad[p] >= 0.5) / counts.sum()
    weight = np.where(side == 1, share / max(side.mean(), 1e-9), (1 - share) / max(1 - side.mean(), 1e-9))
    return train(bags, gaps, target, weight)


def scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality score (0 to 1, higher is better) of every document. A null or empty
    text scores as one without words; null and repeated ids keep their rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.score(batch.column("text")) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the documents alone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scores(docs, fit(docs)).withColumn("keep", F.col("score") >= 0.5)
