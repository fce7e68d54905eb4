"""Web pages as WARC records in a content-addressed archive.

Different payloads are stored once each, under their SHA-256.  Record headers are stored exactly and apart from
them, so an archive full of copies stays small, and questions about records don't read payloads.
A join gives the whole records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import new_work_dir
from tillroll.storage import Workspace

#: Shorter payloads are repeated in every record instead of being referred to.
REVISIT_BYTES = 100
BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_name(page: Column) -> Column:
    """The record's URN, made from what tells the page apart."""
    code = F.md5(F.to_json(page))
    parts = [F.substring(code, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers() -> Column:
    """The WARC header and the HTTP header of each record, up to where the payload begins."""
    revisits = F.col("record_type") == "revisit"
    http = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
    length = F.lit(len(http)) + F.when(revisits, 0).otherwise(F.col("payload_bytes"))
    one_line = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", _record_name(F.col("page"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", one_line),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisits, _record_name(F.col("first")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null where there is no value, and then left out
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(2 * BREAK + http))


def archive_pages(pages: DataFrame, folder: str, id_column: str = "page_id") -> None:
    """Write a record for each of ``pages`` (``id_column``, url, html) to an archive in the new folder ``folder``.

    A null html is an empty payload.  Of the records with equal payloads of 100 bytes or more, the one with the smallest id is the
    ``response`` and the others ``revisit`` it; of equal ids one is the response, and null ids come last.
    Shorter payloads make a response each.  Other columns are not stored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")

    work = Workspace(pages.sparkSession, "page-records")
    page = F.struct(F.col("id").isNull().alias("unnamed"), "id", F.monotonically_increasing_id().alias("row")).alias("page")
    records = work.stored(rows.select(page, "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "rows")
    copied = records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    typed = records.join(copied.where("n > 1").drop("n"), "digest", "left").withColumn(
        "record_type", F.when(F.col("page") != F.col("first"), "revisit").otherwise("response")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("first.id")).alias("refers_to")
    typed.select(F.col("page.id").alias(id_column), "record_type", refers_to, "digest", _headers().alias("header")).write.parquet(f"{folder}/records")
    work.delete()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its id, ``record_type``, ``refers_to``, ``header``, ``payload``, ``payload_bytes`` and ``payload_digest``.

    Revisits have the full payload as well.  Reading fails if a stored payload no longer has its digest.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    actual = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    payloads = stored.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(damaged).alias("payload_digest"),
    )
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest").drop("digest")


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write an archive as ordinary WARC files; revisits have no payload there."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), body).cast("string")
    read_archive(spark, folder).select(record.alias("value")).write.option("lineSep", 2 * BREAK).text(target)


def archive_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Archive all stored pages, and tell from the archive what became of each."""
    target = out_dir or new_work_dir(spark, "page-archive")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archive(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
