"""Resampling and activity bouts against direct versions, with one recording that holds most rows
and spans many chunks."""

from __future__ import annotations

import random

import pytest

from strider.operators import resample


def test_resampled_readings_equal_direct_interpolation(spark, monkeypatch):
    monkeypatch.setattr(resample, "CHUNK_SECONDS", 3)
    draw = random.Random(5)
    rows = [(k, rec, None if k % 50 == 0 else float("nan") if k % 50 == 1 else round(draw.uniform(-2, last), 2),
             draw.random(), 1.0, float(k), str(k % 3))
            for rec, n, last in ((1, 600, 60), (2, 9, 1), (3, 1, 1)) for k in range(2 + rec, 2 + rec + n)]
    rows += [(5000, 1, 400.0, 2.0, 2.0, 2.0, "late"), (5001, 4, 0.03, 1.0, 0.0, 0.0, "a"), (5002, 4, 0.05, 3.0, 0.0, 0.0, "b")]
    found = {(r.recording_id, r.k): r for r in resample.resample(spark.createDataFrame(
        rows, "sample_id long, recording_id long, timestamp double, acc_x double, acc_y double, acc_z double, "
              "activity string")).collect()}
    expected = 0
    for rec in {r[1] for r in rows}:
        times: dict[float, list] = {}
        for r in rows:
            if r[1] == rec and r[2] is not None and r[2] == r[2]:
                times.setdefault(r[2], []).append(r)
        order = sorted(times)
        for k in range(-100, 10_100):
            t = k / 25.0
            if order and order[0] <= t <= order[-1]:
                a, b = max(x for x in order if x <= t), min(x for x in order if x >= t)
                x, y = (sum(r[3] for r in times[s]) / len(times[s]) for s in (a, b))
                got, expected = found[rec, k], expected + 1
                assert got.timestamp == t and got.activity == min(times[a])[6]
                assert got.acc_x == pytest.approx(x if a == t else x + (y - x) * (t - a) / (b - a))
    assert len(found) == expected and found[4, 1].acc_x == pytest.approx(2.0)
