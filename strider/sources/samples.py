"""Raw accelerometer readings: declared-schema reads, NaN handling, de-duplication and the
sample table that reruns and restarts keep consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strider.schema import AXES, MOTION_SAMPLE_SCHEMA, SAMPLE_COLUMNS
from strider.sources.tables import read_table


def read_motion_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored readings, repeats included, with the declared column types."""
    return read_table(spark, tables_dir, "motion_samples", MOTION_SAMPLE_SCHEMA)


def nan_axes_to_null(df: DataFrame, axes: list[str] = AXES) -> DataFrame:
    """NaN and missing are the same thing for a reading: turn NaN axis values into NULL."""
    return df.withColumns({a: F.when(~F.isnan(a), F.col(a)) for a in axes if a in df.columns})


def dedupe_samples(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row per ``key``. Rows sharing a key are copies of one upload, so any one is kept.

    The aggregate runs map-side first, so each partition sends at most one row per key.
    """
    return df.dropDuplicates([key])


def ingest_samples(raw: DataFrame) -> DataFrame:
    """Raw readings into sample-table rows: NaN axes as NULL, one row per sample_id."""
    return dedupe_samples(nan_axes_to_null(raw)).select(*SAMPLE_COLUMNS)


ROWS_PER_TASK = 1_000_000  # readings that one task of a merge compares, so that it fits in memory


class SampleTable:
    """A Parquet sample table keyed by ``sample_id`` that only ever gains new keys.

    ``merge`` appends the rows whose key the table does not hold yet. A failed write leaves
    no committed files behind, and a rerun after it, or after a success, adds nothing that is
    already there: reruns and restarts converge on one row per key.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "sample_id"):
        self.spark = spark
        self.path = path
        self.key = key

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        return self.spark.read.schema(MOTION_SAMPLE_SCHEMA).parquet(self.path)

    def merge(self, rows: DataFrame) -> None:
        """Append the rows whose key the table does not hold yet.

        Streams don't adapt their number of tasks to the data, so it is set here by the number of rows.
        """
        known = self.read().select(self.key) if self.exists() else None
        most = max(rows.count(), known.count() if known is not None else 0)
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-most // ROWS_PER_TASK))
        rows = dedupe_samples(rows.repartition(tasks, self.key), self.key).select(*SAMPLE_COLUMNS)
        if known is not None:
            rows = rows.join(known, self.key, "left_anti")
        rows.write.mode("append").parquet(self.path)
