"""A content-addressed web archive: each payload is stored once, by its digest.

The archive is two tables.  ``payloads`` has each distinct payload under its
SHA-256.  ``records`` has the exact header bytes of every WARC record and the
digest of its payload.  A join of both gives back the original records.

Where pages share a payload of at least ``REVISIT_BYTES`` bytes, the record of
the page with the largest id is the response and the others revisit it.

Defined cases: a null body is an empty payload; a null URL is an empty target;
white space in a URL, which would break the header, is percent-encoded;
repeated rows give repeated records; an empty table gives an empty archive.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import new_work_dir

REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_head(
    kind: Column, record: Column, refers_to: Column, url: Column, sha1: Column, size: Column, archived_at: datetime
) -> Column:
    """The bytes of a WARC record up to its payload."""
    date = archived_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    target = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A")
    target = F.regexp_replace(target, r"\s", "%20")
    block = F.lit(len(HTTP_HEAD)) + F.when(kind == "response", size).otherwise(0)
    revisit = F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), refers_to, F.lit(">\r\n"))
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:page:"), record,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target, F.lit("\r\n"),
        F.when(kind == "revisit", revisit).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), sha1,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block,
        F.lit("\r\n\r\n" + HTTP_HEAD),
    )
    return F.encode(text, "UTF-8")


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    archived_at: datetime | None = None,
) -> None:
    """Write ``pages`` as an archive below ``path``.

    All records are dated ``archived_at``, or now: pages don't tell when they were fetched.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    found = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("payload")
    ).withColumns({"digest": F.unhex(F.sha2("payload", 256)), "sha1": F.sha1("payload"), "size": F.length("payload")})
    # One digest must stand for one payload: a second digest and the size have to agree.
    check = F.struct("sha1", "size")
    payloads = found.groupBy("digest").agg(
        F.any_value("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high")
    )
    verified = F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(
        F.raise_error(F.lit("payloads with one SHA-256 differ"))
    )
    payloads.select("digest", verified.alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    latest = found.groupBy("digest").agg(F.max("id").alias("latest"))
    is_revisit = (F.col("size") >= REVISIT_BYTES) & (F.coalesce("id", F.lit(-1)) < F.col("latest"))
    kind = F.when(is_revisit, "revisit").otherwise("response")
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    head = record_head(kind, name, F.col("latest").cast("string"), F.col("url"), F.col("sha1"), F.col("size"), archived_at or datetime.now(UTC))
    found.drop("payload").join(latest, "digest").select("digest", head.alias("head")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: (record, head, payload, kind, refers_to).

    ``record`` holds the original bytes of the record.  ``payload`` is the full
    payload, that of the response for a revisit, checked against its digest.
    """
    stored = spark.read.schema("digest binary, payload binary").parquet(f"{path}/payloads")
    checked = stored.select(
        "digest",
        F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
        .alias("payload"),
    )
    records = spark.read.schema("digest binary, head binary").parquet(f"{path}/records")
    kind = header_field(F.col("head"), "WARC-Type")
    ending = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    own = F.when(F.col("kind") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return (
        records.join(checked, "digest")
        .withColumn("kind", kind)
        .select(
            F.concat("head", own, ending).alias("record"),
            "head",
            "payload",
            "kind",
            F.nullif(header_field(F.col("head"), "WARC-Refers-To"), F.lit("")).alias("refers_to"),
        )
    )


def header_field(head: Column, name: str) -> Column:
    """A field of a record's header, empty where it is absent."""
    return F.regexp_extract(F.decode(head, "UTF-8"), rf"\n{name}: ([^\r]*)\r\n", 1)


def page_number(urn: Column) -> Column:
    return F.nullif(F.regexp_extract(urn, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = new_work_dir(spark, "web-archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        page_number(header_field(F.col("head"), "WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        page_number(F.col("refers_to")).alias("refers_to"),
    )
