"""Content-addressed web archive: payloads once, headers exactly, records by join.

``write_archive`` stores every distinct payload once under its SHA-1 and every
record's WARC header block as text.  Pages with equal payloads become one
``response`` and ``revisit`` records that refer to it.  ``read_archive`` checks
each payload against its digest and joins headers and payloads back into
records.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EOL = "\r\n"


@F.arrow_udf(T.StringType())
def sha1_base32(payloads: pa.Array) -> pa.Array:
    """Bare upper-case base32 SHA-1 of binary values."""
    return pa.array([base64.b32encode(hashlib.sha1(p.as_buffer()).digest()).decode() for p in payloads], pa.string())


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one WARC record per page below ``path``: ``payloads`` and ``headers``, both Parquet.

    A null html is an empty payload.  Of pages whose equal payloads have at
    least ``revisit_bytes`` bytes, the one with the smallest id is the
    response; smaller payloads are always responses.  Repeated rows of that
    id are responses too, and a null id comes after all others.  Line breaks
    in a url are written percent-encoded, a null url as an empty one.
    """
    records = pages.select(F.col(f"`{id_col}`").alias("page"), F.coalesce(F.col(f"`{url_col}`"), F.lit("")).alias("url"),
                           F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary").alias("payload"))
    records = records.withColumn("digest", sha1_base32("payload"))
    # Copies are merged within each task before the shuffle, so a very common payload stays small.
    (records.groupBy("digest").agg(F.min("page").alias("first_page"), F.first("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))
    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select(F.col("digest").alias("stored"), "first_page")
    light = records.select("page", "url", "digest", F.octet_length("payload").alias("bytes"))
    revisit = (F.col("bytes") >= revisit_bytes) & ~F.col("page").eqNullSafe(F.col("first_page"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(EOL))
    header = F.concat(
        F.lit(f"WARC/1.1{EOL}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page"))), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first_page"))), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")))
    (light.join(firsts, light.digest == firsts.stored).select("digest", header.alias("header"))
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, one row each.

    ``payload`` is the full payload, for revisits that of the response;
    ``record`` is the record as it stands in a WARC file, where a revisit has
    an empty block.  A payload that doesn't match its digest stops the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload_digest", sha1_base32("payload"))
    payloads = payloads.select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload_digest") == F.col("digest"), F.col("payload_digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"))
    field = lambda name, inner="(.*?)": F.regexp_extract("header", f"\r\n{name}: {inner}\r\n", 1)
    page = lambda name: F.nullif(field(name, "<urn:page:(.*?)>"), F.lit("")).cast("long")
    records = spark.read.parquet(f"{path}/headers").join(payloads, "digest")
    block = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("url"), "header", "payload",
        F.concat(F.encode("header", "UTF-8"), F.lit(b"\r\n"), block, F.lit(b"\r\n\r\n")).alias("record"))
