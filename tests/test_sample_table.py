"""The sample table that merges add to."""

from __future__ import annotations

from datetime import datetime

from strider.schema import MOTION_SAMPLE_SCHEMA
from strider.sources import samples as S


def test_a_merge_takes_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 20)
    at = datetime(2026, 1, 1)
    made = {"timestamp": 0.0, "acc_x": 1.0, "acc_y": 1.0, "acc_z": 9.8, "activity": "lying", "source_file": "a.csv",
            "ingested_at": at}
    rows = spark.createDataFrame([tuple(made.get(f.name, i) for f in MOTION_SAMPLE_SCHEMA) for i in range(400)],
                                 MOTION_SAMPLE_SCHEMA)
    table = S.SampleTable(spark, str(tmp_path / "table"))
    table.merge(rows.where("sample_id < 390").unionByName(rows.where("sample_id < 50")))
    assert len(list((tmp_path / "table").glob("part-*"))) > 8 >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.merge(rows)
    assert sorted(r.sample_id for r in table.read().select("sample_id").collect()) == list(range(400))
