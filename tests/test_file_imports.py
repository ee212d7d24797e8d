"""CSV files of differing shape and text files that belong together line by line. All contents are
made up for the tests."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import types as T

from strider.sources.benchmark_files import FILES, UnevenFiles, import_benchmark
from strider.sources.lines import numbered_lines

COLUMNS = T.StructType([T.StructField("sample_id", T.LongType()), T.StructField("acc_x", T.DoubleType()),
                        T.StructField("activity", T.StringType())])


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_keep_their_numbers_in_files_that_are_split(spark, tmp_path, small_splits):
    for name, n in (("a.txt", 300), ("b.txt", 1)):
        (tmp_path / name).write_text("".join(f"{k} {name}\n" for k in range(1, n + 1)))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    found = numbered_lines(spark, str(tmp_path)).collect()
    assert len(found) == 301 and all(r.value == f"{r.line} {r.path.rsplit('/', 1)[1]}" for r in found)


def test_benchmark_files_are_joined_by_line(spark, tmp_path, small_splits):
    codes = spark.createDataFrame([(1, "WALKING")], "activity_id int, label string")
    (tmp_path / "train").mkdir()
    for k, name in enumerate(FILES):
        lines = ["1", "NaN"] if name == "activity" else [f" {k}  {k + 2} NaN", "NaN"]
        (tmp_path / "train" / f"{name}.txt").write_text("\n".join(lines) + "\n")
    first, second = import_benchmark(spark, str(tmp_path), codes).orderBy("line").collect()
    assert (first.line, first.subject, first.activity, first.features) == (1, 0, "WALKING", [2.0, 4.0, None])
    assert (first.body_acc_x_mean, first.body_acc_x_std, first.body_acc_x_max) == (4.0, pytest.approx(2 ** 0.5), 5.0)
    assert (second.activity, second.features, second.total_acc_y_mean, second.total_acc_y_max) == (None, [None], None, None)
    with (tmp_path / "train" / "body_gyro_z.txt").open("a") as f:
        f.write("1\n")
    with pytest.raises(UnevenFiles, match="body_gyro_z 3"):
        import_benchmark(spark, str(tmp_path), codes)
