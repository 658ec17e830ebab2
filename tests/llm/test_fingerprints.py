"""Test fingerprints against a plain integer-sum reference and check their algebraic properties."""

import struct
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from rxlake.llm.fingerprints import delete, fingerprint, insert, fingerprint_similarity
from tests.llm.samples import documents, random_text, with_clashing_columns


def reference_fingerprint(text):
    lanes = [0] * 160
    for paragraph in filter(None, (text or "").encode().splitlines()):
        digest = shake_128(paragraph).digest(144)
        signs = [2 * int(bit) - 1 for byte in digest[128:] for bit in f"{byte:08b}"]
        vector = [*struct.unpack("<32I", digest[:128]), *signs]
        lanes = [(lane + value) % 2**32 for lane, value in zip(lanes, vector)]
    return struct.pack("<160I", *lanes)


def fingerprint_paragraphs(*paragraphs):
    return fingerprint(F.lit("\n".join(paragraphs)))


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_fingerprint_matches_reference_on_edge_cases(spark):
    long_text = "\n".join(f"line {i % 5000}" for i in range(12_000))
    texts = [
        None,
        "",
        "\n\n",
        "é",
        "a\r\nb\n",
        "a\na",
        "a\na",
        "x" * 2_000_000,
        long_text,
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    results = docs_df.select("text", fingerprint("text")).collect()
    assert len(results) == len(texts)
    assert all(actual == reference_fingerprint(text) for text, actual in results)


def test_fingerprint_ignores_order_but_not_content_or_duplicates(evaluate):
    reordered, *others = evaluate(
        fingerprint_paragraphs("b", "a"),
        fingerprint_paragraphs("a", "b", "a"),
        fingerprint_paragraphs("a", "B"),
        fingerprint_paragraphs("ab"),
        fingerprint_paragraphs(),
    )
    assert (
        evaluate(fingerprint_paragraphs("a", "b")) == [reordered]
        and len({reordered, *others}) == 5
    )
    assert evaluate(
        fingerprint_paragraphs(*["a"] * 65_536) == fingerprint_paragraphs()
    ) == [False]


def test_insert_and_delete_update_fingerprint_incrementally(evaluate):
    updated = delete(
        insert(fingerprint_paragraphs("a", "b", "b"), F.lit("c\nd")), F.lit("b\na")
    )
    assert evaluate(updated) == evaluate(fingerprint_paragraphs("d", "c", "b"))


@pytest.mark.parametrize("shared", [0, 10, 20, 30, 39])
def test_similarity_estimates_fraction_of_shared_paragraphs(evaluate, shared):
    left, right = ([random_text(f"{side}{n}", 5) for n in range(40)] for side in "ab")
    [estimate] = evaluate(
        fingerprint_similarity(
            fingerprint_paragraphs(*left),
            fingerprint_paragraphs(*left[:shared], *right[shared:]),
        )
    )
    assert 0 <= estimate < 1 and estimate == pytest.approx(shared / 40, abs=0.2)


def test_similarity_of_equal_empty_and_null_fingerprints(evaluate):
    pairs = [
        (fingerprint_paragraphs("a"), fingerprint_paragraphs("a")),
        (fingerprint_paragraphs(), fingerprint_paragraphs()),
        (fingerprint_paragraphs(), fingerprint_paragraphs("a")),
        (F.lit(None).cast("binary"), fingerprint_paragraphs()),
    ]
    assert evaluate(*[fingerprint_similarity(*pair) for pair in pairs]) == [
        1,
        1,
        0,
        None,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
