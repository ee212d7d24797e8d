"""Content-addressed web archive: payloads once by SHA-256, record headers apart from them.

An archive is a folder with two Parquet tables. ``payloads`` holds every distinct payload under
its digest. ``records`` holds each record's exact header bytes and the digest it points to. A
join of both gives the original WARC records back.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.session import run_folder

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _header(record_type: Column, captured: datetime) -> Column:
    revisit = record_type == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                 F.lit(":"), F.col("copy").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"),
                                 F.coalesce(F.col("first.page_id").cast("string"), F.lit("")), F.lit(":"),
                                 F.col("first.copy").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.lit(len(_HTTP)) + F.when(revisit, 0).otherwise(
            F.col("n_bytes"))).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + _HTTP)).cast("binary")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 100,
                  captured: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8, empty for null. Of equal payloads of ``least_bytes`` or
    more, the one with the smallest page_id is a response and the others revisit it; a null id
    comes after all others. Smaller payloads are all responses. Rows alike in all three columns
    stay separate records, numbered from 1. Other columns aren't archived. All records carry the
    date ``captured``, the time of the call if none is given.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    # Equal rows are counted before the shuffle, and payloads stay out of it.
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url", "copy")
    records = (rows.groupBy("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes"))
               .count().withColumn("copies", F.col("count")))
    first = (records.where(F.col("n_bytes") >= least_bytes).withColumn("copy", F.lit(1).cast("long"))
             .groupBy("digest").agg(F.min(order).alias("first")))
    each = records.join(first, "digest", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    is_first = F.col("first").isNull() | (order == F.col("first"))
    kind = F.when(F.coalesce(is_first, F.lit(False)), "response").otherwise("revisit")
    each.select("digest", _header(kind, captured or datetime.now(UTC)).alias("header")).write.parquet(f"{path}/records")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract(F.col("header").cast("string"), f"\r\n{name}: {pattern}", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_digest, payload_bytes
    and payload, which for a revisit is that of the record it refers to, and record, the exact
    WARC bytes. Fails on a payload that doesn't have its digest."""
    stored = spark.read.parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"))
    records = spark.read.parquet(f"{path}/records").select(
        "header", _field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("digest"),
        _field("WARC-Record-ID", "<urn:page:(-?[0-9]*):").cast("long").alias("page_id"),
        F.coalesce(_field("WARC-Target-URI", "([^\r]*)"), F.lit("")).alias("url"),
        _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?[0-9]*):").cast("long").alias("refers_to"))
    end = F.lit("\r\n\r\n").cast("binary")
    return records.join(stored, "digest").select(
        "page_id", "url", "record_type", "refers_to", F.col("digest").alias("payload_digest"),
        "payload_bytes", "payload", F.when(F.col("record_type") == "revisit", F.concat("header", end))
        .otherwise(F.concat("header", "payload", end)).alias("record"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the records back."""
    path = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
