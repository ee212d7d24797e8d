"""Spark session defaults and shared storage locations.

Jobs that cut lineage or keep tables between runs need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is read from the
session. Only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Folders this process made below the shared folder, by the table that reads them.
_made: set[str] = set()


def local_session(app: str = "strider", cores: str = "*", shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder under the system temporary directory; a
    cluster session without one is an error, since a machine-local folder would lose data
    when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strider-"))
    return spark.sparkContext.getCheckpointDir()


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job keeps between runs."""
    root = checkpoint_root(spark).rstrip("/")
    clean = [re.sub(r"[^A-Za-z0-9_.=-]+", "_", p).strip("_") for p in parts]
    return "/".join([root, "strider", *clean])


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder, for output of one run. Spark's writer
    makes the folder, so any file system that Spark reaches will do."""
    return f"{storage_path(spark, 'runs')}/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder below the shared folder and return
    a DataFrame reading it back.

    Used where several passes read the same intermediate result: each pass then scans the
    written columns it needs instead of recomputing the lineage (and its shuffles). The
    folder goes with ``discard``, or when the process ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    _made.add(path)
    df.write.parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    saved.folder = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Delete the folders that ``materialize`` made for these very tables. Call it once no
    later read can need them."""
    for table in tables:
        path = getattr(table, "folder", None)
        if path in _made:
            fs, target = file_system(table.sparkSession, path)
            fs.delete(target, True)
            _made.discard(path)


@atexit.register
def _discard_rest() -> None:
    context = SparkContext._active_spark_context
    if context is None or context._jsc is None:
        return
    spark = SparkSession.getActiveSession()
    for path in list(_made) if spark else []:
        fs, target = file_system(spark, path)
        fs.delete(target, True)
        _made.discard(path)
