"""Test BPE encoding against tiktoken, and decoding with round trips."""

import heapq
import random
import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxlake.llm.bpe import BytePairCodec
from rxlake.llm.merging import merge_pieces
from rxlake.llm.rank_queue import RankQueue
from rxlake.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    collect_multiset,
    documents,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "It's  we'LL\t\n\n x \r\n<|endoftext|>   ",
    "naïve 日本語 👩‍👩‍👧 ١٢٣ ½ e\u0301",
    "\0\x1c\x1d \x1f\x85\xa0 \u2028\u3000\ufeff\u180e a",
    "x\u088f's 1\U00011de0's \U000323b0!'t",
    "a" * 5001,
    "-" * 999 + " " * 999,
]


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(spark, vocabulary):
    return BytePairCodec(spark, vocabulary)


@given(st.lists(st.none() | st.integers(0, 69_999) | st.integers(60, 70)))
def test_rank_queue_pop_order_matches_heapq(operations):
    queue, heap = RankQueue(70_000), []
    for index, rank in enumerate([*operations, *[None] * len(operations)]):
        if rank is not None:
            queue.push(rank, index)
            heapq.heappush(heap, (rank, index))
        elif heap:
            min_rank, bucket = queue.pop()
            assert [(min_rank, entry) for entry in bucket] == [
                heapq.heappop(heap) for _ in bucket
            ]
        assert bool(queue) == bool(heap)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=6),
)
def test_merge_matches_tiktoken_for_arbitrary_ranks(tokens, pieces):
    """Unlike in a trained vocabulary, a token's parts may have higher ranks or be missing."""
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate(token_bytes)}, "[ab]+"
    )
    ids, offsets = merge_pieces(vocabulary, [piece.encode() for piece in pieces])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(make_reference_encoder(vocabulary), pieces))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    expected = bytes(make_reference_encoder(byte_vocabulary)(all_chars)).decode()
    assert not set(byte_vocabulary.pre_tokens(all_chars)) ^ set(expected)


def test_encodes_counts_and_decodes_texts(spark, codec, vocabulary, given_folder):
    rng = random.Random(3)
    texts = [
        row.text
        for row in spark.read.parquet(f"{given_folder}/documents.parquet").collect()
    ]
    texts += ["".join(chr(rng.randrange(0x800)) for _ in range(300)) for _ in range(50)]
    rows = [(None, text) for text in [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]]
    encoded_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "ids", codec.encode("text")
    )
    results = encoded_df.select(
        "text", "ids", codec.count("text"), codec.decode("ids")
    ).collect()
    reference_encode = make_reference_encoder(vocabulary)
    expected_rows = Counter()
    assert len(results) == len(rows)
    for text, ids, token_count, decoded in results:
        assert ids == reference_encode(text or "")
        assert (token_count, decoded) == (len(ids), (text or "").encode())
        expected_rows[None, struct.pack(f"<{len(ids)}I", *ids), decoded] += 1
    assert collect_multiset(codec.round_trip(encoded_df)) == expected_rows


def test_megabyte_pre_tokens_round_trip(spark, codec):
    texts = [random_text(1, 200_000).replace(" ", ""), "0" * 1_000_000, " " * 1_000_000]
    encoded_df = documents(spark, texts).withColumn("ids", codec.encode("text"))
    assert (
        encoded_df.filter(codec.decode("ids") == F.col("text").cast("binary")).count()
        == 3
    )


def test_decode_propagates_null_and_rejects_unknown_ids(spark, codec):
    assert (
        spark.range(1).select(codec.decode(F.lit(None).cast("array<int>"))).first()[0]
        is None
    )
    with pytest.raises(Exception, match="token ids must be"):
        spark.range(1).select(codec.decode(F.lit([1, 60_000]))).collect()


def test_encode_avoids_shuffle_and_handles_empty_input(spark, codec):
    encoded_df = spark.range(0, 0, 1, 2).select(
        codec.encode(F.col("id").cast("string"))
    )
    assert encoded_df.collect() == [] and "Exchange" not in get_executed_plan(
        encoded_df
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="255 single bytes"):
        Vocabulary({b"a": 0})
