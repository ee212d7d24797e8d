"""Jobs over the raw sample table: ingestion, cleaning and table profiles.

Every job takes a Spark session and the folder holding the study's tables, and returns a
DataFrame. Jobs that keep tables between runs write them below the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.operators import clean as C
from strider.operators import profile as P
from strider.schema import AXES, DERIVED
from strider.session import materialize, run_folder, storage_path
from strider.sources.samples import (SampleTable, ingest_samples, nan_axes_to_null,
                                     read_motion_samples)
from strider.sources.stores import load_samples, save_samples
from strider.sources.tables import read_table

NUMERIC_SUMMARY_COLUMNS = ["sample_id", "recording_id", "user_id", "session_id", "timestamp",
                           *AXES, *DERIVED]
CORRELATION_COLUMNS = ["timestamp", *AXES, *DERIVED]


def _source_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def deduped_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample_id, NaN axes as NULL."""
    return ingest_samples(read_motion_samples(spark, tables_dir))


def cleaned_samples(spark: SparkSession, tables_dir: str,
                    columns: list[str] | None = None) -> DataFrame:
    """The cleaned sample table: de-duplicated, complete, labelled, clipped and derived.

    With ``columns``, only those sample columns are carried (with ``sample_id`` and the
    axes, which cleaning reads), so the de-duplicating shuffle and the written intermediate
    hold no column the caller does not use. The cleaned rows are the same either way.
    """
    deduped = deduped_samples(spark, tables_dir)
    if columns is not None:
        deduped = deduped.select(*dict.fromkeys(["sample_id", *columns, *AXES]))
    return C.clean_samples(deduped)


def sample_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored readings into the sample table kept for this source, check it
    against the format rules, and return the table.

    The table lives below the shared checkpoint folder; a rerun or a resumed run merges
    again and adds no row whose sample_id is already there.
    """
    table = SampleTable(spark, storage_path(spark, "sample_table", _source_key(tables_dir)))
    table.merge(nan_axes_to_null(read_motion_samples(spark, tables_dir)))
    stored = table.read()
    P.validate_samples(stored).write.mode("overwrite").parquet(table.path + "_validation")
    return stored


def clean_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_samples(spark, tables_dir)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_motion_samples(spark, tables_dir)
    return C.cleaning_report(raw, ingest_samples(raw))


def validate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validate_samples(read_motion_samples(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile(read_motion_samples(spark, tables_dir))


def value_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.value_distribution(read_motion_samples(spark, tables_dir), ["activity", "user_id"])


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_summary(cleaned_samples(spark, tables_dir), NUMERIC_SUMMARY_COLUMNS)


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_summary(cleaned_samples(spark, tables_dir), NUMERIC_SUMMARY_COLUMNS,
                             approximate=True)


def axis_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.axis_histogram(cleaned_samples(spark, tables_dir))


def sample_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.correlation_matrix(cleaned_samples(spark, tables_dir), CORRELATION_COLUMNS)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_counts(cleaned_samples(spark, tables_dir))


def sample_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned samples to a fresh folder and read them back."""
    path = run_folder(spark, "cleaned-samples") + "/samples"
    save_samples(cleaned_samples(spark, tables_dir), path)
    return load_samples(spark, path)


# A reading beyond this many m/s² on any axis (about 8 g) counts as a spike.
SPIKE_LIMIT = 80.0
# A reading received more than this long after its recording's first one counts as late.
LATE_AFTER_HOURS = 24


def recording_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded recording: declared against stored rows, repeated copies, incomplete
    readings, spikes and late arrivals; recordings without readings, and readings of
    unknown recordings, included.

    Copies are counted per recording before de-duplicating; the de-duplicated readings are
    written once and read by two aggregates keyed by recording, both combined map-side. The
    per-recording first arrival joins back by key, and adaptive execution picks the join
    strategy from the measured size of that one-row-per-recording table.
    """
    raw = read_motion_samples(spark, tables_dir)
    stored = raw.groupBy("recording_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    deduped = materialize(ingest_samples(raw).select(
        "recording_id", "ingested_at", *AXES), "quality-samples")
    first = deduped.groupBy("recording_id").agg(F.min("ingested_at").alias("first_ingest"))
    late_at = F.col("first_ingest") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    spike = None
    for a in AXES:
        cond = F.abs(F.col(a)) > F.lit(SPIKE_LIMIT)
        spike = cond if spike is None else spike | cond
    per_recording = deduped.join(first, "recording_id").groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("acc_x").isNull() | F.col("acc_y").isNull()
                   | F.col("acc_z").isNull()).alias("incomplete_rows"),
        F.count_if(spike).alias("spike_rows"),
        F.count_if(F.col("ingested_at") > late_at).alias("late_rows"))
    recordings = read_table(spark, tables_dir, "recordings").select(
        "recording_id", "user_id", "sampling_hz", "declared_rows")
    counts = stored.join(per_recording, "recording_id")
    out = recordings.join(counts, "recording_id", "full")
    zero = F.lit(0).cast("bigint")
    n = {c: F.coalesce(F.col(c), zero) for c in
         ["stored_rows", "distinct_rows", "incomplete_rows", "spike_rows", "late_rows"]}
    return out.select(
        "recording_id", "user_id", "sampling_hz", "declared_rows",
        n["stored_rows"].alias("stored_rows"), n["distinct_rows"].alias("distinct_rows"),
        (n["stored_rows"] - n["distinct_rows"]).alias("repeated_rows"),
        (n["distinct_rows"] - F.col("declared_rows")).alias("declared_gap"),
        n["incomplete_rows"].alias("incomplete_rows"), n["spike_rows"].alias("spike_rows"),
        n["late_rows"].alias("late_rows"))
