"""WARC record I/O and a content-addressed archive that deduplicates payloads by SHA-256 digest.

A record is a row with two binary columns: ``header``, all bytes before the payload (the WARC fields and the HTTP
header), and ``payload``. An archive consists of two Parquet tables: ``headers`` stores each record's exact header and
payload digest, and ``payloads`` stores the bytes for each digest. Joining them reconstructs the records byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.skew import Lookup, salted_join
from skytally.workspace import materialize

_BLANK_LINE = "\r\n\r\n"
_PAGE_ID_FIELD = "Page-ID"
_ORIGINAL_PAGE_ID_FIELD = "Refers-To-Page-ID"
_HEADERS_SCHEMA = "header binary, digest string, carries_payload boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"
_BATCH_BYTES = 8 * 1024 * 1024


def build_page_records(
    pages_df: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC 1.1 record (header, payload) for each row of ``pages_df`` (page_id, url, html).

    The payload is the UTF-8 encoded html, or empty if null. Among duplicate payloads of at least ``min_revisit_bytes``,
    the smallest page_id becomes a ``response`` and the rest become ``revisit`` records that reference it and have no
    payload. Rows tied for the smallest id are all responses, and null ids sort last. A null id or url omits the
    corresponding field, and line breaks in a url are percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages_df = pages_df.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    originals_df = pages_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = originals_df.agg(
        first_page.alias("original"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    pages_df = Lookup(originals_df.drop("copies"), "digest").join_to(pages_df, "left")

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    date = F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": _record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        _ORIGINAL_PAGE_ID_FIELD: original["page_id"],
    }
    record_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        _PAGE_ID_FIELD: F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.length(record_payload),
    }
    header = F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return pages_df.select(header.alias("header"), record_payload.alias("payload"))


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write records (header, payload) to an archive in the new directory ``path``, treating null payloads as empty.

    The job fails if a payload does not match the SHA-256 digest in its header. Only duplicate payloads are shuffled,
    one copy per task. The headers table is written last, so its presence marks the archive as complete.
    """
    header = F.col("header")
    payload = F.coalesce("payload", F.lit(b""))
    header_digest = F.nullif(
        F.regexp_extract(
            get_header_field(header, "WARC-Payload-Digest"),
            "^sha256:([0-9a-f]{64})$",
            1,
        ),
        F.lit(""),
    )
    is_reference = (
        get_header_field(header, "WARC-Type").eqNullSafe("revisit")
        & (F.length(payload) == 0)
        & header_digest.isNotNull()
    )
    digest = F.when(is_reference, header_digest).otherwise(
        _verify_digest(F.sha2(payload, 256), header_digest)
    )
    headers_df = materialize(
        records_df.select(
            "header", digest.alias("digest"), (~is_reference).alias("carries_payload")
        )
    )

    digest_counts_df = headers_df.filter("carries_payload").groupBy("digest").count()
    duplicate_digests = Lookup(
        digest_counts_df.filter(F.col("count") > 1).select("digest"), "digest"
    )
    payloads_df = records_df.filter(~is_reference).select(
        F.sha2(payload, 256).alias("digest"), payload.alias("payload")
    )
    if not duplicate_digests.is_empty:
        deduplicated_df = duplicate_digests.join_to(
            payloads_df, "left_semi"
        ).dropDuplicates(["digest"])
        payloads_df = duplicate_digests.join_to(payloads_df, "left_anti").unionByName(
            deduplicated_df
        )
    payloads_df.write.parquet(f"{path}/payloads", compression="zstd")
    headers_df.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records (header, payload), including duplicates, with revisit payloads resolved in ``content``.

    Every payload is verified against its digest. A corrupt or missing payload fails the job, except that a revisit
    referencing a payload outside this archive gets null content. The join is salted to handle skewed digests.
    """
    headers_df = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads_df = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    digest = _verify_digest(F.sha2("payload", 256), F.col("digest"))
    payloads_df = payloads_df.select(
        digest.alias("digest"), F.col("payload").alias("content")
    )
    missing_payload_error = F.raise_error(
        F.concat(F.lit("The archive has no payload for digest "), "digest")
    )
    content = F.coalesce(
        "content", F.when(F.col("carries_payload"), missing_payload_error)
    )
    payload = F.when(F.col("carries_payload"), content).otherwise(F.lit(b""))
    joined_df = salted_join(headers_df, payloads_df, ["digest"], "left")
    return joined_df.select(
        "header", payload.alias("payload"), content.alias("content")
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read page_id, url, record_type, refers_to and full ``content`` from archived ``build_page_records`` output."""
    header = F.col("header")
    return read_archive(spark, path).select(
        get_header_field(header, _PAGE_ID_FIELD).cast("long").alias("page_id"),
        get_header_field(header, "WARC-Target-URI").alias("url"),
        get_header_field(header, "WARC-Type").alias("record_type"),
        get_header_field(header, _ORIGINAL_PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        "content",
    )


def write_warc_files(
    records_df: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to the new directory ``path`` as standard gzipped WARC files for use by other tools."""
    serialized_df = records_df.select(
        F.concat("header", F.coalesce("payload", F.lit(b""))).cast("string")
    )
    serialized_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep=_BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records (header, payload) from plain or gzipped WARC files. A truncated file fails the job."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            while records := _read_record_batch(stream):
                yield pa.record_batch(
                    [pa.array(column, pa.binary()) for column in zip(*records)],
                    ["header", "payload"],
                )

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(parse_files, "header binary, payload binary")


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if absent. Any HTTP header that follows is not searched."""
    fields = F.substring_index(header.cast("string"), _BLANK_LINE, 1)
    return F.get(
        F.regexp_extract_all(fields, F.lit(rf"\r\n(?i:{name}):[ \t]*([^\r\n]*)")), 0
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(_BLANK_LINE))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID from the page id, url and digest, so that task retries write identical output."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, url, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _verify_digest(actual: Column, expected: Column) -> Column:
    mismatch_error = F.raise_error(
        F.concat(F.lit("A payload does not match its digest "), expected)
    )
    return (
        F.when(expected.isNull(), actual)
        .when(actual == expected, expected)
        .otherwise(mismatch_error)
    )


def _read_record_batch(stream: BinaryIO) -> list[tuple[bytes, bytes]]:
    """Read about ``_BATCH_BYTES`` of records from the stream. Returns an empty list at EOF."""
    records, start_offset = [], stream.tell()
    while stream.tell() - start_offset < _BATCH_BYTES and (
        warc_header := stream.readline()
    ):
        while not warc_header.endswith(_BLANK_LINE.encode()) and (
            line := stream.readline()
        ):
            warc_header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            length_match
            and warc_header.startswith(b"WARC/")
            and stream.read(4) == _BLANK_LINE.encode()
        ):
            raise ValueError(
                f"A WARC record is malformed or cut off: {warc_header[:200]!r}"
            )
        http_header, separator, payload = block.partition(_BLANK_LINE.encode())
        is_http = re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", warc_header
        )
        records.append(
            (warc_header + http_header + separator, payload)
            if is_http
            else (warc_header, block)
        )
    return records
