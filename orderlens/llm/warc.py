"""Web archives that store every payload once.

An archive is a folder with two tables.  ``payloads`` holds each distinct payload under its
SHA-256 digest.  ``headers`` holds one WARC header per page, exactly as it stands in a WARC
file.  A page whose payload was archived before gets a *revisit* record, which names the first
page.  Joining both tables by digest gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are not worth a reference: each page keeps a response record.
LEAST_SHARED = 100
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_DATE = "1970-01-01T00:00:00Z"


def _header(page: Column, url: Column, date: str, digest: Column, size: Column, first: Column) -> Column:
    """The header block of a record; ``first`` is the page that a revisit refers to, else NULL."""
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(BREAK))
    revisit = first.isNotNull()
    identifier = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    # control characters would end the line, and % marks what is written for them
    safe = F.coalesce(url, F.lit(""))
    for code in ("%", "\r", "\n"):
        safe = F.replace(safe, F.lit(code), F.lit(f"%{ord(code):02X}"))
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", identifier(page)),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", safe),
        line("WARC-Payload-Digest", F.lit("sha256:"), digest),
        F.when(revisit, F.concat(line("WARC-Refers-To", identifier(first)), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(size).cast("string")),
        F.lit(BREAK),
    )


def write_archive(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = EMPTY_DATE
) -> None:
    """Archive all rows of ``pages`` in ``folder``, which must be new.

    Of pages with equal payloads of LEAST_SHARED bytes or more, the one with the smallest id gets
    the response record.  A NULL payload reads as empty, a NULL url as ''; a NULL id counts as
    the largest.  Repeated rows get a record each.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("page"),
        F.col(url).cast("string").alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("size"),
        payload.alias("payload"),
    )
    # copies are dropped in each task before the shuffle
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page").alias("first"), F.count(F.lit(1)).alias("times")
    )
    found = rows.drop("payload").join(shared.where("times > 1").drop("times"), "digest", "left")
    earlier = F.when(F.coalesce(F.col("page") != F.col("first"), F.col("first").isNotNull()), F.col("first"))
    header = _header(F.col("page"), F.col("url"), date, F.col("digest"), F.col("size"), earlier)
    found.select("digest", header.alias("header")).write.parquet(f"{folder}/headers")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload, payload_bytes); fails on a payload that no longer matches its digest."""
    stored = spark.read.schema("digest string, payload string").parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long")
    intact = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload_bytes", F.when(intact, F.octet_length("payload").cast("long")).otherwise(damaged))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every header: page_id, url, record_type, refers_to, payload_digest, header."""
    stored = spark.read.schema("digest string, header string").parquet(f"{folder}/headers")
    field = lambda name, pattern: F.regexp_extract("header", rf"{BREAK}{name}: {pattern}{BREAK}", 1)
    number = lambda name: F.nullif(field(name, "<urn:page:(-?[0-9]*)>"), F.lit("")).cast("long")
    url = field("WARC-Target-URI", "([^\r\n]*)")
    for code in ("\n", "\r", "%"):
        url = F.replace(url, F.lit(f"%{ord(code):02X}"), F.lit(code))
    return stored.select(
        number("WARC-Record-ID").alias("page_id"),
        url.alias("url"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("payload_digest"),
        "header",
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived page: the fields of its header, its full payload and the payload's size.

    Columns that a query leaves out are not read or joined, payloads included."""
    payloads = read_payloads(spark, folder).withColumnRenamed("digest", "payload_digest")
    return read_headers(spark, folder).join(payloads, "payload_digest")


def write_warc_files(spark: SparkSession, folder: str, out: str) -> None:
    """Write an archive as standard WARC files, compressed, for other tools.

    A record is its header, its payload (none for a revisit) and two line breaks."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    records = read_archive(spark, folder).select(F.concat("header", body).alias("value"))
    records.write.option("lineSep", 2 * BREAK).option("compression", "gzip").text(out)
