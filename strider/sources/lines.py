"""Text files taken line by line, with each line's true number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strider.session import materialize


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the text files below ``root``: path, line (from 1) and value.

    Spark splits large files, so a row's place among the rows read says nothing by itself. The lines
    are written once with the block they stand in and their place there. How many lines earlier
    blocks of a file hold comes from a summary of one row per block.
    """
    block = ["path", "block"]
    read = materialize(
        spark.read.option("recursiveFileLookup", "true").text(root).select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"), "value"), "text-lines")
    blocks = read.groupBy(*block).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*block, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return read.join(starts, block).select(
        "path", (F.col("start") + F.col("id") - F.col("first") + 1).alias("line"), "value")
