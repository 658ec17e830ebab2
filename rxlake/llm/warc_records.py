"""Build WARC 1.1 (ISO 28500) records as Spark columns, and read and write WARC files.

A record consists of a ``header``, a ``payload`` and a trailing blank line. The header holds the
exact bytes before the payload: the WARC fields and, for HTTP records, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.sources.arrow_files import can_open, open_file

BLANK_LINE = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READ = 1024 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024


def header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header from the first line, one line per non-null field and a trailing blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))


def warc_field(header: Column | str, name: str) -> Column:
    """Extract a WARC field from a header or full record, returning null if it is missing."""
    text = (F.col(header) if isinstance(header, str) else header).cast("string")
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.substring_index(text, BLANK_LINE, 1), pattern, 1), F.lit("")
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory of WARC files, one per partition."""
    unterminated_record = F.col("record").substr(
        F.lit(1), F.length("record") - len(BLANK_LINE)
    )
    records.select(unterminated_record.cast("string")).write.text(
        path, compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``(header, payload)`` rows, failing on corrupt records.

    Tasks stream files a few megabytes at a time, so file size is not limited by memory. If Arrow
    cannot access the file system, Spark loads each file's raw contents in full instead.
    """
    files = spark.read.format("binaryFile").load(path)
    content = (
        F.lit(None).cast("binary") if can_open(files.inputFiles()) else F.col("content")
    )
    input_df = files.select("_metadata.file_path", content.alias("content"))
    return input_df.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            raw_stream = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(uri)
            )
            with io.BufferedReader(raw_stream, _BYTES_PER_READ) as stream:
                yield from _parse_file(stream, uri)


def _parse_file(stream: io.BufferedReader, path: str) -> Iterator[pa.RecordBatch]:
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    records, batch_bytes = [], 0
    while record := _read_next_record(stream, path):
        records.append(record)
        batch_bytes += sum(map(len, record.values()))
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _read_next_record(stream: BinaryIO, path: str) -> dict[str, bytes] | None:
    blank_line = BLANK_LINE.encode()
    header = stream.readline()
    if not header:
        return None
    if not header.startswith(b"WARC/"):
        raise ValueError(f"{path}: expected a WARC record, found {header[:40]!r}")
    while not header.endswith(blank_line) and (line := stream.readline()):
        header += line
    length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
    block = stream.read(int(length_match[1])) if length_match else b""
    if not length_match or stream.read(len(blank_line)) != blank_line:
        raise ValueError(f"{path}: a record does not end where its Content-Length says")
    if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
        http_header, separator, block = block.partition(blank_line)
        header += http_header + separator
    return {"header": header, "payload": block}
