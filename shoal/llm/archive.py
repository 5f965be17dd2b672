"""A content-addressed web archive: every payload is stored once, under its own digest.

The archive is two tables. ``payloads`` holds each distinct payload with its SHA-256 digest;
``records`` holds the exact header block of every record with the digest of its payload. A record
is put together again by a join of the two. Digests are computed anew whenever payloads are read,
and a payload that doesn't match its digest stops the read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.operators.joins import checked_broadcast

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_OF_CONV = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
#: The profile of records that revisit an equal payload, as the format defines it.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """Base32 of a digest of 40 hexadecimal digits: every 5 of these make 4 signs."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, at, 5), 16, 32), 4, "0")
             for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _BASE32_OF_CONV, _BASE32)


def record_header(kind: Column, record_id: Column, uri: Column, digest: Column, refers_to: Column,
                  length: Column, date: str) -> Column:
    """The header block of a WARC record, with its closing empty line. A record with a ``refers_to``
    is a revisit, whose own block is empty."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), record_id, F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(uri, r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.coalesce(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to, F.lit(">"))),
                   F.lit("")),
        F.when(refers_to.isNull(), line("Content-Type", F.lit("text/html; charset=UTF-8")))
        .otherwise(line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        line("Content-Length", length), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id",
                  url_column: str = "url", payload_column: str = "html",
                  least_bytes: int = 0, date: str | None = None) -> None:
    """Writes one record per row under ``path``, a new folder, dated ``date`` (such as
    ``2024-05-31T12:00:00Z``; by default now).

    Of the records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id is the response and the others revisit it; of repeated rows, one is the response. Shorter
    payloads are all responses. A null payload counts as empty; a null id is written as an empty
    one and is the response only if all its copies lack an id.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(pages[payload_column], F.lit("")), "UTF-8")
    read = pages.select(pages[id_column].cast("long").alias("id"), pages[url_column].alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    digests = staged(read.select("id", "url", "digest", base32(F.sha1("payload")).alias("sha1"),
                                 F.octet_length("payload").alias("bytes")), "page-digests")
    stored = staged(digests.groupBy("digest").agg(F.max("id").alias("response")), "responses")
    place = F.row_number().over(Window.partitionBy("id", "digest").orderBy("url"))
    rows = digests.join(stored, "digest").withColumn("place", place)
    is_response = ((F.col("bytes") < least_bytes)
                   | (F.col("id").eqNullSafe(F.col("response")) & (F.col("place") == 1)))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows.select(
        record_header(F.when(is_response, "response").otherwise("revisit"), text("id"),
                      F.col("url"), F.col("sha1"), F.when(~is_response, text("response")),
                      F.when(is_response, F.col("bytes")).otherwise(0).cast("string"), date
                      ).alias("header"), "digest").write.parquet(f"{path}/records")
    chosen = checked_broadcast(stored.select(F.col("digest").alias("wanted"), "response"))
    once = read.join(chosen, F.col("id").eqNullSafe(F.col("response"))
                     & (F.col("digest") == F.col("wanted")), "left_semi").select("digest", "payload")
    if not digests.groupBy("id", "digest").count().where("count > 1").isEmpty():
        once = once.dropDuplicates(["digest"])
    once.write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest``, ``payload`` and ``payload_bytes``; a damaged payload stops the read."""
    payload = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
        .cast("binary"))
    return (spark.read.parquet(f"{path}/payloads").select("digest", payload.alias("payload"))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: its exact ``header``, the fields read from it, and its
    ``payload`` with ``payload_bytes``. Unused columns are not read."""
    field = lambda name, value: F.nullif(
        F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    records = spark.read.parquet(f"{path}/records").select(
        "header", "digest", field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").cast("long").alias("record_id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("uri"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>").cast("long").alias("refers_to"))
    return records.join(read_payloads(spark, path), "digest").drop("digest")


def whole_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_id`` and the exact bytes of every ``record``, as a WARC file holds them one after
    another: header, block and two line ends. The block of a revisit is empty."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return read_archive(spark, path).select("record_id", F.concat(
        F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(pages: DataFrame, path: str, id_column: str = "page_id") -> DataFrame:
    """Archives ``pages`` under ``path`` and reads them back: per record its id, the size and
    digest of its full payload, its type, and the record that a revisit refers to."""
    write_archive(pages, path, id_column)
    return read_archive(pages.sparkSession, path).select(
        F.col("record_id").alias(id_column), "payload_bytes", "payload_digest", "record_type",
        "refers_to")
