"""Embeddings, URL rules and the page archive against direct versions. All rows are made up."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from strider.llm import embeddings, urls, warc
from strider.session import run_folder


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(120, 16))
    x = np.concatenate([x, x[:40] + draw.normal(scale=0.15, size=(40, 16)), x[:10]])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (904, [])]
    # Small blocks: every bucket is split, and the result must not change.
    got = embeddings.near_equal_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                        recall=0.9999, block=5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reach = near.copy()
    while (more := reach @ reach).sum() != reach.sum():
        reach = more
    expected = {k: (int(near[k].sum()) - 1, int(np.flatnonzero(reach[k])[0])) for k in range(len(x))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected | {
        k: (0, k) for k, _ in odd}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_very_large_and_very_small_vectors_link(spark):
    rows = [(0, [1e300, 1e300]), (1, [3.0, 3.1]), (2, [1e-300, 1.1e-300]), (3, [-1e308, 1e308])]
    got = embeddings.near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                        recall=0.9999).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3)}


def test_url_rules_equal_a_direct_search(spark):
    rules = [*urls.PAGE_RULES, ("b.com", "", "block"), ("b.com", "/x", "allow"), ("b.com", "/x/y", "block")]
    pages = ["http://WWW.Example.com/en/1?q", "https://example.com/en/", "http://example.com", "x.com/en/",
             None, "", "http://a.b.com/x/y/z", "http://b.com/x/q", "http://b.com?x", "http://bb.com/x", "ftp://net/es/",
             "http://a.net/fr", "http://a.net/fr/#", "http://www.example.com/de/", "://", "http://b.com/x/y"]
    rows = [(k, u) for k, u in enumerate(pages)] + [(3, pages[0]), (None, pages[1])]
    expected = Counter()
    for page_id, url in rows:
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
        host = host.lower()
        fits = [(h.count("."), len(p), h + p, v) for h, p, v in rules
                if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        expected[(page_id, host, path, *best[2:])] += 1
    found = urls.filter_pages(spark.createDataFrame(rows, "page_id long, url string"),
                              spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert Counter(map(tuple, found.collect())) == expected


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a", long), (2, "http://b\r\nX: y", long), (9, None, long), (4, "u", "short"),
            (3, "u", "short"), (7, "u", None), (2, "http://b\r\nX: y", long), (None, "u", long)]
    path = run_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read_archive(spark, path).collect()
    assert Counter((r.page_id, bytes(r.payload)) for r in found) == Counter(
        (k, (h or "").encode()) for k, _, h in rows)
    for r in found:
        assert r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload)
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert len(block) == length + 4 and (r.record_type == "revisit" or r.payload in block)
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in found)
    assert kinds[(2, "response", None)] == 1 and kinds[(2, "revisit", 2)] == 1
    assert kinds[(None, "revisit", 2)] == 1 and kinds[(4, "response", None)] == 1
    assert spark.read.parquet(f"{path}/payloads").count() == 3
