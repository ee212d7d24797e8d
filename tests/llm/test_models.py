"""Trained text models, judged on texts they haven't seen. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from strider.llm import quality, toxicity
from tests.llm.rows import SCHEMA, documents


def test_toxicity_finds_unseen_spellings(spark):
    draw = random.Random(5)
    plain = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows, labels = [], []
    for k in range(400):
        words = draw.choices(plain, k=40)
        if k % 4 == 0:  # an invented insult with an ending of its own
            words[draw.randrange(40)] = "zwoxkri" + "".join(draw.choices("aeiou", k=3))
        rows.append((k, " ".join(words), None, None, None, None))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows + documents()[-20:], SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame(labels[:300] + [(None, 1), (5, None)], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.scores(docs.limit(400), model).collect()}
    right = sum((score[k] >= 0.5) == (y == 1) for k, y in labels[300:])
    assert right >= 95
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.scores(docs, model).where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_without_labels_gives_the_known_share(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scores(docs, model).where("score > 0.001").count() == 0


def test_a_clean_text_is_not_called_bad_for_its_length(spark):
    # Made-up prose: few words are common and most are rare, as in real texts.
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijklm", k=draw.randint(3, 9))) for _ in range(60_000)]
    prose = lambda n: " ".join(vocabulary[int(60_000 ** draw.random()) - 1] for _ in range(n))
    texts = [prose(50_000), *(prose(300) for _ in range(300)),
             *(" ".join(draw.choices(vocabulary[:12], k=300)) for _ in range(60))]
    n, measures = quality._measure(pa.array(texts[:2]))
    votes = quality._votes(n, measures)[:, None] // 3 ** np.arange(len(quality.RULES)) % 3
    assert not (votes == quality._BAD).any()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in quality.scores(docs, quality.fit(docs)).collect()}
    assert all((score[k] >= 0.5) == (k <= 300) for k in score)


def test_quality_rules_and_scorer_find_each_kind_of_junk(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghijklm", k=draw.randint(2, 8)))
    junk = [lambda: " ".join(word() + draw.choice(["%%%", "&&&", "***"]) for _ in range(60)),
            lambda: " ".join(w for _ in range(6) for w in [word()] * 12),
            lambda: " ".join([word().upper() + "!!" for _ in range(20)] * 3)]
    rows = [(k, (junk[k % 3]() if k % 8 == 0 else " ".join(word() for _ in range(70)) + "."),
             None, None, None, None) for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    score = {r.doc_id: r.score for r in quality.scores(docs, quality.fit(docs)).collect()}
    assert sum((score[k] < 0.5) == (k % 8 == 0) for k in score) >= 590
    odd = spark.createDataFrame(documents(), SCHEMA)
    kept = quality.good_documents(odd, quality.fit(odd))
    assert kept.columns == odd.columns and kept.count() <= odd.count()
    none = odd.limit(0)
    assert quality.scores(none, quality.fit(none)).count() == 0


def test_a_rule_with_many_false_alarms_loses_weight():
    # Invented votes: three rules see one kind of bad text, and one of them also speaks against
    # a share of all other texts.
    def lone_vote(false_alarms: float) -> float:
        draw = np.random.default_rng(3)
        is_bad = draw.random(50_000) < 0.1
        chance = np.zeros((50_000, len(quality.RULES)))
        chance[:, 0] = np.where(is_bad, 0.8, false_alarms)
        chance[is_bad, 1:3] = 0.8
        votes = np.where(draw.random(chance.shape) < chance, quality._BAD, quality._GOOD)
        patterns, counts = np.unique(votes @ 3 ** np.arange(votes.shape[1]), return_counts=True)
        bad = dict(zip(patterns.tolist(), quality.fit_votes(patterns, counts).tolist()))
        assert bad[0] < 0.01 and bad[3 + 9] > 0.9
        return bad[1]

    assert lone_vote(0.0001) >= 0.5
    assert lone_vote(0.3) < 0.1
