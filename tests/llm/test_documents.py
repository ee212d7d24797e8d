"""Whole-text operators against direct versions on small tables."""

from __future__ import annotations

import os
import pickle
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strider.llm import contamination, neardup, packing, sharding, wavelet
from strider.session import run_folder
from tests.llm.rows import SCHEMA, documents


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def ids_of(file: str, end: int) -> Counter:
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file)).encode
    return Counter((d[0], tuple(encode(d[1] or "", add_special_tokens=False).ids) + (end,))
                   for d in documents())


def test_token_files_give_back_every_id(spark, docs):
    path = run_folder(spark, "test-tokens")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_token_files(docs, path, file, end_id=1, block_tokens=500)
    rows = sorted(wavelet.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == ids_of(
        "word_bpe_49k.json", 1)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    named = [r.doc_id for r in rows if r.doc_id is not None]
    assert named == sorted(named)

    stream = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    for token in (1, int(np.bincount(stream[stream > 1]).argmax()), 49_000, 1 << 20):
        places = np.flatnonzero(stream == token).tolist()
        found = wavelet.find_token(spark, path, token).orderBy("position").collect()
        assert [r.position for r in found] == places
        assert wavelet.count_token(spark, path, token) == len(places)
        start = {r.start + k: (r.doc_id, k) for r in rows for k in range(r.n_tokens)}
        assert [(r.doc_id, r.place) for r in found] == [start[k] for k in places]
    asked = [0, 499, len(stream) - 1]
    assert wavelet.tokens_at(spark, path, [*asked, len(stream)]) == {k: stream[k] for k in asked}


def test_no_documents_give_token_files_without_tokens(spark, docs):
    path = run_folder(spark, "no-tokens")
    wavelet.write_token_files(docs.limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert wavelet.read_token_files(spark, path).count() == wavelet.count_token(spark, path, 1) == 0


def test_wavelet_matrix_answers_without_decoding():
    values = np.random.default_rng(1).integers(0, 50, 5000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(values, 16)
    assert (matrix.decode() == values).all()
    assert [matrix.access(k) for k in (0, 1023, 1024, 4999)] == values[[0, 1023, 1024, 4999]].tolist()
    for value in (0, 17, 49, 50, 70_000):
        assert matrix.find(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value, 3000) == (values[:3000] == value).sum()


def test_packing_cuts_at_every_border_and_loses_nothing(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, file, end_id=0, length=64).orderBy("sequence_id", "offset").collect()
    stream = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces])
    assert all(p.sequence_id * 64 + p.offset == at for p, at in zip(
        pieces, np.cumsum([0, *(p.length for p in pieces)])))
    found, at = Counter(), 0
    while at < len(stream):
        piece = next(p for p in pieces if p.sequence_id * 64 + p.offset == at)
        assert piece.start == 0
        found[(piece.doc_id, tuple(stream[at:at + piece.doc_tokens].tolist()))] += 1
        at += piece.doc_tokens
    assert found == ids_of("byte_bpe_50k.json", 0)


def test_shards_are_contiguous_and_balanced(spark, docs):
    rows = sharding.byte_shards(docs.where("length(text) < 5000 or text is null"), 5).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    most = max(r.size for r in rows)
    assert set(size) == set(range(5)) and max(size.values()) - min(size.values()) <= 2 * most
    for shard in size:
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
    texts = Counter((d[0], len((d[1] or "").encode()) + 8, zlib.crc32((d[1] or "").encode()))
                    for d in documents() if len(d[1] or "") < 5000)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts


def test_a_tiny_last_document_stays_in_the_last_shard(spark):
    rows = [(1, "a" * 3_000_000), (2, "b" * 3_000_000), (3, "c")]
    found = sharding.byte_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2, overhead=0)
    assert {r.doc_id: (r.shard, r.slot) for r in found.collect()} == {1: (0, 0), 2: (1, 0), 3: (1, 1)}


def test_a_worker_keeps_no_more_than_one_block_of_the_benchmark(tmp_path):
    blocks = []
    for k in range(3):
        (tmp_path / str(k)).write_bytes(pickle.dumps(k))
        blocks.append(Broadcast(path=str(tmp_path / str(k))))  # as a worker gets it
    for _ in range(2):
        held = [(k, sum("_value" in vars(b) for b in blocks)) for k in contamination._in_turn(blocks)]
        assert held == [(0, 1), (1, 1), (2, 1)]


def test_written_shards_hold_every_row_once(spark, docs):
    path = run_folder(spark, "test-shards")
    sharding.write_shards(docs, path, 4)
    written = spark.read.parquet(path)
    assert Counter(map(tuple, written.select(docs.columns).collect())) == Counter(documents())
    assert written.select("shard", "slot").distinct().count() == len(documents())


def test_shards_of_documents_that_have_a_shard_already(spark, docs):
    path = run_folder(spark, "shards-again")
    named = docs.select("doc_id", "text", F.lit("a").alias("Shard"), F.lit("b").alias("slot"))
    sharding.write_shards(named, path, 4)
    written = spark.read.parquet(path)
    assert Counter(map(tuple, written.select(named.columns).collect())) == Counter(
        (row[0], row[1], "a", "b") for row in documents())
    assert written.select("shard_", "slot_").distinct().count() == len(documents())


def groups(rows: list[tuple]) -> Counter:
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(row[1]))
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
             for g in group}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("frequent, crowd", [(1, 64), (1000, 64), (1000, 1)])  # pairs of shingles, single, crowded
def test_near_duplicates_equal_all_pairs(docs, frequent, crowd, monkeypatch):
    monkeypatch.setattr(neardup, "_CROWD", crowd)
    found = neardup.near_duplicates(docs, frequent=frequent).collect()
    assert Counter(map(tuple, found)) == groups(documents())


def test_one_of_each_group_stays(docs):
    kept = neardup.one_of_each(docs)
    assert kept.columns == docs.columns
    expected = {(i, n, c) for i, n, c in groups(documents()) if i == c}
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in expected}


def test_benchmark_passages_equal_a_direct_search(spark, docs):
    words = [lowered(d[1]).split() for d in documents()]
    items = [(1, " ".join(words[0][:14])), (2, " ".join(words[5][2:13]).upper()), (3, "changed"),
             (4, None), (5, "..."), (None, "one"), (1, " ".join(words[9][:12]))]
    windows: dict[tuple, set] = {}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for item, text in items:
        w = re.findall(pattern, lowered(text))
        for k in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    expected = Counter()
    for row in documents():
        w, hit, seen = re.findall(pattern, lowered(row[1])), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    seen |= found
        expected[(row[0], len(w), len(hit), tuple(sorted(seen - {None})))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(docs, benchmark, most_words=20).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    clean = contamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for key, n in expected.items() if not key[2])


def test_empty_tables(spark, docs):
    none, file = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack(none, file, 0).count() == 0
    assert sharding.byte_shards(none, 3).count() == 0
    assert neardup.near_duplicates(none).count() == 0
    assert contamination.find_passages(none, benchmark).count() == 0
    assert contamination.without_benchmark(docs, benchmark).count() == docs.count()
