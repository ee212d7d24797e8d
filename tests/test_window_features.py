"""Window features on hand-built windows, checked against worked values and NumPy."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strider.operators import features as FT
from strider.operators.windows import label_windows, majority_label
from strider.plans.windows import mean_abs_deviation, signal_to_noise


def windows_of(spark, arrays: dict[int, list[float]]):
    rows = [(k, [(i, float(v), float(v), float(v), float(v), float(v)) for i, v in enumerate(a)])
            for k, a in arrays.items()]
    schema = ("window_id long, w array<struct<rn:long, acc_x:double, acc_y:double, acc_z:double, "
              "acc_magnitude:double, acc_total_no_gravity:double>>")
    return spark.createDataFrame(rows, schema)


def features_of(spark, values, names, window_size=None, fs=25.0):
    w = windows_of(spark, {1: values})
    out = FT.signal_features_long(w, ["window_id"], names, ["acc_x"],
                                  window_size or len(values), fs)
    return out.first().asDict()


def test_basic_quantiles_energy_shape(spark):
    r = features_of(spark, [1, 2, 4, 9], FT.BASIC + FT.QUANTILES + FT.ENERGY + FT.SHAPE)
    assert r["mean"] == 4 and r["var"] == pytest.approx(9.5)
    assert (r["median"], r["q25"], r["q75"]) == pytest.approx((3, 1.75, 5.25))
    assert r["energy"] == 102
    assert r["skewness"] == pytest.approx(0.768417, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(-1.0)


def test_peaks_flat_top_counts_once_and_edges_never(spark):
    r = features_of(spark, [0, 2, 2, 0, 1, 0, 3, 3], FT.PEAKS, window_size=25)
    assert r["num_peaks"] == 1
    assert r["avg_peak_height"] == 2 and r["max_peak_height"] == 2


def test_zero_crossings(spark):
    r = features_of(spark, [-1, 0, 1, 0], FT.CROSSINGS)
    assert r["zero_crossings"] == 1 and r["zero_crossing_rate"] == pytest.approx(0.25)


def test_spectrum_of_a_pure_tone(spark):
    values = [math.sin(2 * math.pi * 3 * j / 25) for j in range(25)]
    r = features_of(spark, values, FT.SPECTRUM)
    assert r["dominant_freq"] == pytest.approx(3.0)
    assert r["dominant_freq_magnitude"] == pytest.approx(12.5)
    assert r["spectral_energy"] == pytest.approx(156.25)
    assert r["band_1_energy"] == pytest.approx(156.25)
    assert r["spectral_entropy"] == pytest.approx(0.0, abs=1e-9)


def test_nyquist_is_excluded_and_constant_window_has_no_spectrum(spark):
    assert features_of(spark, [1, -1, 1, -1], FT.SPECTRUM)["spectral_energy"] == pytest.approx(0)
    c = features_of(spark, [2.5] * 25, FT.SPECTRUM + FT.SHAPE)
    assert c["spectral_energy"] == 0 and c["spectral_entropy"] == 0
    assert c["skewness"] == 0 and c["kurtosis"] == 0


def test_random_windows_match_numpy(spark):
    rng = np.random.default_rng(7)
    arrays = {k: list(np.round(rng.normal(size=25) * 512) / 512) for k in range(20)}
    # Made-up odd window: long flat stretches.
    arrays[99] = [1.0] * 10 + [2.0] * 5 + [1.0] * 10
    w = windows_of(spark, arrays)
    out = {r.window_id: r for r in FT.signal_features_long(
        w, ["window_id"], FT.BASIC + FT.QUANTILES + FT.ENERGY + FT.CROSSINGS + FT.SPECTRUM,
        ["acc_x"], 25, 25.0).collect()}
    for k, a in arrays.items():
        v = np.array(a)
        r = out[k]
        assert r.mean == pytest.approx(v.mean())
        assert r.std == pytest.approx(v.std())
        assert r.median == pytest.approx(np.median(v))
        assert r.q25 == pytest.approx(np.percentile(v, 25))
        assert r.rms == pytest.approx(math.sqrt((v * v).mean()))
        below = v < v.mean()
        assert r.zero_crossings == int((below[1:] != below[:-1]).sum())
        mags = np.abs(np.fft.rfft(v))[1:13]
        if v.max() == v.min():
            mags[:] = 0
        assert r.spectral_energy == pytest.approx((mags ** 2).sum())
        assert r.dominant_freq == pytest.approx((np.argmax(mags) + 1) * 25 / 25)


def test_cross_axis_constant_axis_zeroes_all_correlations(spark):
    rows = [(1, [(i, 1.0, float(i % 3), float(i % 3), 0.0) for i in range(6)])]
    schema = ("window_id long, w array<struct<rn:long, acc_x:double, acc_y:double, "
              "acc_z:double, acc_magnitude:double>>")
    out = FT.window_cross_features(spark.createDataFrame(rows, schema), ["window_id"]).first()
    assert (out.acc_xy_correlation, out.acc_xz_correlation, out.acc_yz_correlation) == (0, 0, 0)


def test_tilt(spark):
    for z, angle in [(4.9, 60.0), (12.0, 0.0)]:
        rows = [(1, [(i, 0.0, 0.0, z, z) for i in range(4)])]
        schema = ("window_id long, w array<struct<rn:long, acc_x:double, acc_y:double, "
                  "acc_z:double, acc_magnitude:double>>")
        out = FT.window_cross_features(spark.createDataFrame(rows, schema), ["window_id"]).first()
        assert out.avg_tilt_angle == pytest.approx(angle)


def test_majority_label_ties_go_to_the_earliest(spark):
    df = spark.createDataFrame([(1, ["b", "b", "a", "a"]), (2, ["a", "b", "b", "a"]),
                                (3, [None, None, "x"])], "id int, labels array<string>")
    lab, cnt = majority_label(F.col("labels"))
    got = {r.id: (r.l, r.c) for r in df.select("id", lab.alias("l"), cnt.alias("c")).collect()}
    assert got == {1: ("b", 2), 2: ("a", 2), 3: (None, 2)}


def test_functions_over_a_window_do_not_take_its_values_out_for_every_element(spark):
    rows = spark.createDataFrame([(1, [(0.1, 0.2, 9.8)] * 3)],
                                 "window_id long, w array<struct<acc_x double, acc_y double, acc_z double>>")
    wide = FT.window_features_wide(rows, ["window_id"], signals=["acc_x"])
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = wide._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "lambda" in plan and not re.search(r"w#\d+\.acc_x\[", plan)


def test_example_aggregates_compute_a_window_mean_once(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 6.0],)], "v array<double>")
    found = rows.select(mean_abs_deviation(F.col("v")).alias("mad"), signal_to_noise(F.col("v")).alias("snr"))
    assert found.first() == (2.0, pytest.approx(3.0 / np.std([1.0, 2.0, 6.0])))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan and not re.search(r"lambda \S+ - \(aggregate\(", plan)


def test_built_in_features_are_computed_by_the_batch_and_not_value_by_value(spark):
    rng = np.random.default_rng(5)
    arrays = {k: list(rng.normal(size=25 + k % 2)) for k in range(40)}
    wide = FT.window_features_wide(windows_of(spark, arrays), ["window_id"])
    assert "aggregate(" not in wide._jdf.queryExecution().optimizedPlan().toString()
    together = {r.window_id: r for r in wide.collect()}
    for k in (0, 1):  # alone and among others, the same to the last bit
        assert FT.window_features_wide(windows_of(spark, {k: arrays[k]}), ["window_id"]).first() == together[k]
