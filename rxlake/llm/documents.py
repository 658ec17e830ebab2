"""Shared helpers for document tables, which require the columns ``doc_id`` and ``text``.

Null text is treated as empty. Documents are keyed by id and text hash, so rows with a null or
duplicate id remain distinguishable, and duplicate rows get the same results. Other columns may
have any name: they are nested in a struct to avoid collisions with internal columns.

Corpus-level operators scan their input more than once, and a retried task must read the same rows
in the same order. The input should therefore be a materialized table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.sources.columns import has_column

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty(text).cast("binary")


def document_key() -> Column:
    """Build the document join key as a struct, so it matches even when the id is null.

    The key is cast to its exact stored type, since a mismatch would add a shuffle to the join.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return each row as a ``key`` and a ``document`` struct, for joining to operator results."""
    return docs.select(document_key(), F.struct("*").alias("document"))


def replace_document_text(keyed_docs: DataFrame, text: Column) -> DataFrame:
    """Return the original columns with ``text`` replaced, recomputing ``n_chars`` if present."""
    docs = keyed_docs.select(
        F.col("document").withField("text", text).alias("new")
    ).select("new.*")
    if has_column(docs, "n_chars"):
        return docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs
