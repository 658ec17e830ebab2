"""Byte-exact round-trip tests for the WARC archive. All pages and corrupt files are synthetic."""

import gzip
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxlake.llm import warc_records
from rxlake.llm.warc_archive import Archive, summarize_pages
from rxlake.llm.warc_records import read_warc_files, warc_field, write_warc_files
from rxlake.sources.literals import create_local_dataframe
from tests.helpers import configured, values
from tests.llm.samples import collect_multiset, with_clashing_columns

BODY = "é" * 50
HUGE = "<p>\r\n\r\nWARC/1.1\r\n\0</p>" * 200_000
PAGES = [
    (7, "http://a.example/", BODY),
    (3, "http://b.example/", BODY),
    (3, "http://b.example/", BODY),
    (None, "http://c.example/", BODY),
    (4, "http://d.example/\r\nWARC-Page-ID: 99", "x" * 99),
    (5, None, "x" * 99),
    (6, "", None),
    (8, "http://e.example/", ""),
    (9, "http://f.example/", HUGE),
]


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(df, ["digest", "payload", "header", "page", "size"])


def make_external_record(record_type, content_type, block):
    headers = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nX-Odd: \t1\r\ncontent-type: {content_type}\r\n"
    return (
        f"{headers}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    warc_archive.store_pages(pages(spark, PAGES))
    return warc_archive


def test_every_page_is_archived_as_response_or_revisit(archive):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3) if page_id in (7, None) else ("response", None)
        )
        expected[
            page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference
        ] += 1
    assert collect_multiset(summarize_pages(archive.records())) == expected


def test_payloads_are_deduplicated(spark, archive):
    payloads = [
        bytes(row.payload)
        for row in spark.read.parquet(archive.payloads_path).collect()
    ]
    assert sorted(payloads) == sorted(
        text.encode() for text in (BODY, "x" * 99, "", HUGE)
    )


def test_revisit_refers_to_original_record(archive):
    field_names = ("WARC-Page-ID", "WARC-Record-ID", "WARC-Refers-To")
    rows = (
        archive.records()
        .select(*[warc_field("record", name) for name in field_names])
        .collect()
    )
    ids_by_page = {page_id: ids for page_id, *ids in rows}
    assert ids_by_page["7"][1] == ids_by_page["3"][0] != ids_by_page["7"][0]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    write_warc_files(archive.records(), str(tmp_path / "files"), compression)
    restored_archive = Archive(spark, str(tmp_path / "second"))
    restored_archive.store_records(read_warc_files(spark, str(tmp_path / "files")))
    assert collect_multiset(restored_archive.records()) == collect_multiset(
        archive.records()
    )


def test_external_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    http_response = b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + bytes(range(256))
    records = [
        make_external_record(
            "warcinfo", "application/warc-fields", b"software: test\r\n\r\nmore"
        ),
        make_external_record("response", "application/http", http_response),
        make_external_record(
            "response", "application/http", http_response.replace(b"200", b"203", 1)
        ),
        make_external_record("revisit", "application/http", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc_archive = Archive(spark, str(tmp_path / "archive"))
    warc_archive.store_records(read_warc_files(spark, str(tmp_path / "crawl.warc.gz")))
    assert sorted(values(warc_archive.records(), "record")) == sorted(records)
    assert spark.read.parquet(warc_archive.payloads_path).count() == 3


def test_streams_file_exceeding_spark_binary_file_limit(spark, tmp_path):
    record = make_external_record("resource", "text/plain", b"abcdef" * 1000)
    (tmp_path / "100% große.warc").write_bytes(record * 2000)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert read_warc_files(spark, str(tmp_path)).count() == 2000


def test_falls_back_to_spark_reader_without_direct_file_access(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "far.warc").write_bytes(
        make_external_record("resource", "text/plain", b"abcdef")
    )
    with monkeypatch.context() as patch:
        patch.setattr(warc_records, "can_open", lambda uris: False)
        records = read_warc_files(spark, str(tmp_path))
    assert values(records, "payload") == [b"abcdef"]


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("resource", "text/plain", b"abcdef")[:-7]
    )
    with pytest.raises(Exception, match="cut.warc: a record does not end"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "column, value", [("payload", b"tampered"), ("digest", "0" * 64)]
)
def test_corrupt_or_missing_payload_raises_on_read(spark, tmp_path, column, value):
    warc_archive = Archive(spark, str(tmp_path))
    warc_archive.store_pages(pages(spark, PAGES[:1]))
    [row] = pq.read_table(warc_archive.payloads_path).to_pylist()
    warc_archive.payloads_path = str(tmp_path / "damaged.parquet")
    pq.write_table(
        pa.Table.from_pylist([row | {column: value}]), warc_archive.payloads_path
    )
    with pytest.raises(Exception, match="missing or does not match"):
        warc_archive.records().collect()


def test_incremental_crawl_stores_only_new_payloads(spark, tmp_path):
    warc_archive = Archive(spark, str(tmp_path))
    warc_archive.store_pages(pages(spark, [(1, None, BODY)]), "may")
    may_records = collect_multiset(warc_archive.records())
    warc_archive.store_pages(pages(spark, [(2, None, BODY), (3, None, "new")]), "june")

    assert values(spark.read.parquet(warc_archive.payloads_path), "payload") == [
        BODY.encode(),
        b"new",
    ]
    assert values(warc_archive.records("june"), "payload") == [BODY.encode(), b"new"]
    assert collect_multiset(warc_archive.records()) == may_records + collect_multiset(
        warc_archive.records("june")
    )
    with pytest.raises(FileExistsError, match="june"):
        warc_archive.store_pages(pages(spark, []), "june")
    with pytest.raises(ValueError, match="plain name"):
        warc_archive.records("../payloads")


def test_interrupted_crawl_write_can_be_retried(spark, tmp_path, monkeypatch):
    warc_archive = Archive(spark, str(tmp_path))
    pages_df = pages(spark, PAGES[:2])

    def store_and_crash(payloads):
        Archive._add_payloads(warc_archive, payloads)
        raise ConnectionError("lost before the headers were written")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warc_archive, "_add_payloads", store_and_crash)
        warc_archive.store_pages(pages_df)
    warc_archive.store_pages(pages_df)
    assert values(summarize_pages(warc_archive.records()), "page_id") == [3, 7]
    assert spark.read.parquet(warc_archive.payloads_path).count() == 1


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc_archive = Archive(spark, str(tmp_path))
    warc_archive.store_pages(pages(spark, []))
    assert summarize_pages(warc_archive.records()).collect() == []
