"""Test corpus queries against reference SQL or the underlying operator's expected output."""

import struct
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

from rxlake.llm import queries
from rxlake.llm.vocabulary import Vocabulary
from rxlake.specs import build_statement
from tests.helpers import assert_same_table
from tests.llm.samples import documents


@pytest.mark.parametrize(
    "name", ["archived_pages", "near_duplicate_groups", "url_verdicts"]
)
def test_matches_reference_sql_on_provided_tables(spark, given_folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{given_folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(build_statement(name)))
    assert_same_table(getattr(queries, name)(spark, given_folder).toArrow(), expected)


def test_pii_spans_are_counted_listed_and_hashed(spark, tmp_path):
    # The address and password are fake test values.
    texts = ["é a@b.org password=c0ffee15g00d42 1.2.3.4", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_spans_hash = sha256(b"email:2:9,ip:34:41").hexdigest()
    assert sorted(queries.personal_data(spark, str(tmp_path)).collect()) == [
        (0, 1, 1, 0, 0, base_spans_hash, "email:2:9,secret:19:33,ip:34:41"),
        (1, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_tokens_and_decoded_bytes_are_hashed(spark, tmp_path):
    documents(spark, ["Hello world", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ranks = Vocabulary.load().ranks
    packed_ids = struct.pack("<2I", ranks[b"Hello"], ranks[b" world"])
    assert sorted(queries.token_round_trip(spark, str(tmp_path)).collect()) == [
        (0, 2, sha256(packed_ids).hexdigest(), sha256(b"Hello world").hexdigest()),
        (1, 0, sha256(b"").hexdigest(), sha256(b"").hexdigest()),
    ]
