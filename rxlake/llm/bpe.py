"""Byte-level BPE encoding and decoding as column functions. No shuffle is required."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.batches import gather_ranges, to_list_array, slice_by_size
from rxlake.llm.documents import text_bytes
from rxlake.llm.merging import merge_pieces
from rxlake.llm.vocabulary import Vocabulary

_BYTES_PER_QUEUE = 16 * 1024 * 1024
_BYTES_PER_RESULT = 256 * 1024


class BytePairCodec:
    """BPE codec for whole texts. Special token strings are encoded as ordinary text.

    Each function maps one column row by row, independently of document ids, duplicate rows and
    other columns. Null text is treated as empty and produces no tokens. Invalid UTF-8 is decoded
    as replacement characters.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary | None = None):
        self._vocabulary = spark.sparkContext.broadcast(
            vars(vocabulary or Vocabulary.load())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        broadcast = self._vocabulary

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            encoded = [
                gather_ranges(*encoding)
                for encoding in _encode_pretokens(
                    _restore_vocabulary(broadcast.value), texts
                )
            ]
            return to_list_array(encoded, np.int32)

        # Marked nondeterministic only to stop Spark from re-running the UDF for each use of the ids.
        return bpe_encode.asNondeterministic()(text_bytes(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text without materializing its token id array."""
        broadcast = self._vocabulary

        @F.arrow_udf("long")
        def bpe_count(texts: pa.Array) -> pa.Array:
            encodings = _encode_pretokens(_restore_vocabulary(broadcast.value), texts)
            counts = [
                (offsets[indices + 1] - offsets[indices]).sum()
                for _, offsets, indices in encodings
            ]
            return pa.array(counts, pa.int64())

        return bpe_count(text_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array returns null; a null or unknown id is an error."""
        broadcast = self._vocabulary

        @F.arrow_udf("binary")
        def bpe_decode(rows: pa.Array) -> pa.Array:
            decode = _restore_vocabulary(broadcast.value).decode
            decoded = [
                decode(row.values.to_numpy()) if row.is_valid else None for row in rows
            ]
            return pa.array(decoded, pa.binary())

        return bpe_decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row in one pass, returning ``doc_id``, ``ids`` and ``decoded``.

        The ids are packed into one binary value as little-endian uint32, as in training files.
        """
        broadcast = self._vocabulary

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _restore_vocabulary(broadcast.value)
            for batch in batches:
                encoded = (
                    gather_ranges(*encoding)
                    for encoding in _encode_pretokens(vocabulary, batch["text"])
                )
                for row_slice in slice_by_size(batch["text"], _BYTES_PER_RESULT):
                    id_arrays = list(islice(encoded, row_slice.stop - row_slice.start))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "ids": [ids.astype("<u4").tobytes() for ids in id_arrays],
                            "decoded": [vocabulary.decode(ids) for ids in id_arrays],
                        }
                    )

        texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        return texts.mapInArrow(
            encode_and_decode, "doc_id long, ids binary, decoded binary"
        )


def _restore_vocabulary(fields: dict) -> Vocabulary:
    """Rebuild a vocabulary from its fields, since the class itself cannot be broadcast."""
    vocabulary = Vocabulary.__new__(Vocabulary)
    vars(vocabulary).update(fields)
    return vocabulary


def _encode_pretokens(
    vocabulary: Vocabulary, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per text, the ids and offsets of distinct pre-tokens and the text's pre-token indices."""
    for row_slice in slice_by_size(texts, _BYTES_PER_QUEUE):
        pieces, indices_per_text = _deduplicate_pretokens(vocabulary, texts[row_slice])
        ids, offsets = merge_pieces(vocabulary, pieces)
        yield from ((ids, offsets, indices) for indices in indices_per_text)
        del pieces, indices_per_text


def _deduplicate_pretokens(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[Sequence[bytes], list[np.ndarray]]:
    piece_to_index = defaultdict(count().__next__)
    indices_per_text = []
    for text in texts:
        pieces = vocabulary.pre_tokens(text.as_py().decode(errors="replace"))
        indices_per_text.append(
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32, len(pieces))
        )
    return [piece.encode() for piece in piece_to_index], indices_per_text
