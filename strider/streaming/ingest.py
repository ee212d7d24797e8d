"""Continuous ingestion of readings into the de-duplicated sample table, and stateless
scoring of benchmark feature rows as they arrive.

Both are Structured Streaming queries over a landing folder of Parquet files. Progress is
kept in a checkpoint folder, so a stopped query resumes where it left off. Ingestion merges
each micro-batch into the sample table by key (an anti-join against the stored keys), so a
replayed batch or a reading that arrives again days later adds nothing; no streaming state
grows with the number of keys. Scoring is stateless and appends to a Parquet table, whose
file sink records committed batches so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strider.ml.training import FittedModel, score
from strider.schema import MOTION_SAMPLE_SCHEMA
from strider.sources.samples import SampleTable, nan_axes_to_null


def ingest_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int = 1, available_now: bool = True
                  ) -> StreamingQuery:
    """Start merging readings from Parquet files in ``landing`` into the sample table at
    ``table_path``; each micro-batch takes up to ``max_files_per_trigger`` new files."""
    table = SampleTable(spark, table_path)
    stream = (spark.readStream.schema(MOTION_SAMPLE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(nan_axes_to_null(batch))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def score_stream(spark: SparkSession, landing: str, schema, model: FittedModel,
                 codes: DataFrame, n_features: int, output: str, checkpoint: str,
                 max_files_per_trigger: int = 1, available_now: bool = True
                 ) -> StreamingQuery:
    """Start scoring benchmark windows arriving in ``landing``: rows with the full feature
    count and a known activity code get the model's prediction and confidence, appended to
    the Parquet table at ``output``."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    known = F.broadcast(codes.select("activity_id"))
    kept = (stream.join(known, "activity_id", "left_semi")
            .filter(F.size("features") == n_features))
    out = score(model, kept, ["window_row"]).drop("probability")
    writer = (out.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()
