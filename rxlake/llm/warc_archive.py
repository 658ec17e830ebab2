"""A content-addressed web archive that reconstructs WARC records from two Parquet tables.

``payloads`` stores each distinct payload once, keyed by its SHA-256. ``headers`` stores every
record's exact header and payload digest, in one directory per crawl. Digests are verified on both
write and read.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.documents import text_bytes
from rxlake.llm.warc_records import BLANK_LINE, header_block, warc_field
from rxlake.operators.joins import salted_join
from rxlake.sources import folders
from rxlake.sources.scratch import with_shuffle_cleanup, materialize

FIRST_CRAWL = "first"
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
# Standard WARC profile for revisit records identified by their payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive:
    """A directory-backed archive of named crawls that supports one writer at a time.

    Each crawl writes only payloads not already in the archive. Headers are written last, so an
    interrupted write can be retried, while reusing the name of a completed crawl raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.headers_path = f"{path}/headers"
        self.payloads_path = f"{path}/payloads"

    def store_records(self, records: DataFrame, crawl: str = FIRST_CRAWL) -> None:
        """Store ``(header, payload)`` rows read from WARC files, treating null payloads as empty."""
        payloads = records.select(
            "header", *_content_addressed_columns(F.coalesce("payload", F.lit(b"")))
        )
        declared_digest = F.regexp_extract(
            warc_field("header", "WARC-Payload-Digest"), "^sha256:(.*)", 1
        )
        is_reference = (
            (warc_field("header", "WARC-Type") == "revisit")
            & (F.length("payload") == 0)
            & declared_digest.rlike("^[0-9a-f]{64}$")
        ).eqNullSafe(True)
        digest = (
            F.when(is_reference, declared_digest)
            .otherwise(F.col("digest"))
            .alias("digest")
        )
        headers = payloads.select("header", digest, (~is_reference).alias("inline"))
        self._store(headers, payloads, crawl)

    def store_pages(
        self,
        pages: DataFrame,
        crawl: str = FIRST_CRAWL,
        captured_at: datetime = UNKNOWN_DATE,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Store a record for each row of ``(page_id, url, html)``; other columns are ignored.

        When pages in a crawl share a payload of at least ``min_revisit_bytes``, the page with the
        smallest id becomes a response record and the rest become revisit records. Null ids sort
        last, the URL breaks ties, and duplicate rows produce identical records. Null html becomes
        an empty payload, and a null URL becomes ``about:blank``.
        """
        payloads = pages.select(
            "page_id", "url", *_content_addressed_columns(text_bytes("html"))
        )
        page = F.struct(
            F.col("page_id").isNull().alias("unnamed"), "page_id", "url"
        ).alias("page")
        captures = materialize(
            payloads.select(page, "digest", F.length("payload").alias("size"))
        )
        originals = (
            captures.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page").alias("original"))
        )
        original = F.when(F.col("original") != F.col("page"), F.col("original"))
        headers = salted_join(captures, originals, ["digest"], "left").select(
            _page_header(F.col("page"), original, captured_at)
            .cast("binary")
            .alias("header"),
            "digest",
            original.isNull().alias("inline"),
        )
        self._store(headers, payloads, crawl)

    def records(self, crawl: str | None = None) -> DataFrame:
        """Return each ``record`` as written, with its ``header``, full ``payload`` and ``digest``.

        Reads the given crawl, or all crawls by default. A revisit record gets the payload of the
        record it references, or null if that payload is not in the archive. The read fails if a
        payload is corrupt, or is missing for any other type of record.
        """
        headers_path = self.headers_path if crawl is None else self._headers_of(crawl)
        headers = self.spark.read.parquet(headers_path, recursiveFileLookup=True)
        error_message = F.concat(
            F.lit("payload is missing or does not match its digest "), "digest"
        )
        digest_matches = F.sha2("payload", 256) == F.col("digest")
        payloads = self.spark.read.parquet(self.payloads_path).withColumn(
            "payload",
            F.when(digest_matches, F.col("payload")).otherwise(
                F.raise_error(error_message)
            ),
        )
        body = F.when(
            F.col("inline"), F.coalesce("payload", F.raise_error(error_message))
        )
        record = F.concat("header", body.otherwise(b""), F.lit(BLANK_LINE.encode()))
        joined = salted_join(headers, payloads, ["digest"], "left")
        return joined.select(record.alias("record"), "header", "payload", "digest")

    def _headers_of(self, crawl: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", crawl):
            raise ValueError(
                f"a crawl needs a plain name such as 2025-06, not {crawl!r}"
            )
        return f"{self.headers_path}/{crawl}"

    def _store(self, headers: DataFrame, payloads: DataFrame, crawl: str) -> None:
        if folders.list_directory(self.spark, self._headers_of(crawl)):
            raise FileExistsError(f"the archive already has a crawl named {crawl}")
        self._add_payloads(payloads)
        headers.write.parquet(
            self._headers_of(crawl), mode="append", compression="zstd"
        )

    def _add_payloads(self, payloads: DataFrame) -> None:
        """Append new payloads, deduplicating by content to detect digest collisions among them."""
        new_payloads = payloads.select("digest", "payload").distinct()
        if folders.list_directory(self.spark, self.payloads_path):
            existing_digests = self.spark.read.parquet(self.payloads_path).select(
                "digest"
            )
            new_payloads = new_payloads.join(existing_digests, "digest", "left_anti")
        with_shuffle_cleanup(new_payloads).write.parquet(
            self.payloads_path, mode="append", compression="zstd"
        )
        digest_counts = (
            self.spark.read.parquet(self.payloads_path).groupBy("digest").count()
        )
        if collision := digest_counts.filter(F.col("count") > 1).first():
            raise ValueError(
                f"different payloads share the digest {collision['digest']}"
            )


def summarize_pages(records: DataFrame) -> DataFrame:
    """Return the WARC metadata, payload size and payload digest of reconstructed page records."""
    return records.select(
        warc_field("record", "WARC-Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc_field("record", "WARC-Type").alias("record_type"),
        warc_field("record", "WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def _content_addressed_columns(payload: Column) -> list[Column]:
    return [F.sha2(payload, 256).alias("digest"), payload.alias("payload")]


def _page_header(page: Column, original: Column, captured_at: datetime) -> Column:
    is_revisit = original.isNotNull()
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Page-ID": original["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(header_block("WARC/1.1", fields), http_header)


def _target_uri(page: Column) -> Column:
    """Return the page's target URI, with line breaks escaped to prevent header injection."""
    url = F.coalesce(F.nullif(page["url"], F.lit("")), F.lit("about:blank"))
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(page: Column) -> Column:
    """Derive a deterministic UUID from the capture, so that a retried task writes the same record."""
    hex_digest = F.sha2(F.concat_ws(" ", page["page_id"], page["url"], "digest"), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
