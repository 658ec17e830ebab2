"""Detect and redact PII with weak supervision, using native DataFrame operations.

Regexes generate candidate spans, labelers vote on them, and a classifier trained on those votes
makes the final prediction. Valid e-mail addresses, IP addresses, card numbers and international
phone numbers are *base* spans, which are always reported; the classifier adds the other kinds.

Offsets are in code points, and ends are exclusive. Null text has no spans. Every row gets a result,
even with a null or duplicate id; duplicate rows get the same result and count once in training.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.arrays import let
from rxlake.llm import pii_labelers
from rxlake.llm.documents import (
    document_key,
    to_keyed_documents,
    replace_document_text,
    text_or_empty,
)
from rxlake.llm.pii_kinds import BASE_KINDS, KINDS, PiiKind
from rxlake.llm.weak_supervision import SpanClassifier, fit_span_classifier
from rxlake.sources.scratch import materialize

_CONTEXT_CHARS = 40


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return all matches as ``key``, ``kind``, ``start``, ``end``, ``votes`` and ``traits``."""
    hints = list(dict.fromkeys(kind.hint for kind in KINDS))
    matches = [
        F.when(
            F.col("text").rlike(hint),
            F.concat(*[_find_matches(k) for k in KINDS if k.hint == hint]),
        ).otherwise(F.array())
        for hint in hints
    ]
    # Spark returns only the matches and the gaps between them, so offsets are running sums.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    return (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select("key", F.inline(F.concat(*matches)))
        .select(
            "key",
            "kind",
            "number",
            "advance",
            F.length("value").alias("length"),
            pii_labelers.labeler_votes().alias("votes"),
            pii_labelers.span_traits().alias("traits"),
        )
        .distinct()
        .withColumns({"end": end, "start": end - F.col("length")})
        .select("key", "kind", "start", "end", "votes", "traits")
    )


def find_pii_spans(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``key`` and ``spans``, sorted by start and then kind, for each document with PII.

    If no classifier is given, one is fitted on these documents. Non-base spans contained in an
    earlier span are dropped. ``covered`` is the maximum end offset of the preceding spans.
    """
    candidates = materialize(find_candidate_spans(docs))
    classifier = classifier or fit_span_classifier(candidates)
    is_base = F.col("kind").isin(*BASE_KINDS)
    is_valid = F.col("votes")[pii_labelers.LABELERS.index("well_formed")] > 0
    window = Window.partitionBy("key").orderBy("start", "order")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = F.struct("start", "order", "end", "kind", "covered")
    return (
        candidates.filter(
            F.when(is_base, is_valid).otherwise(classifier.probability() > 0.5)
        )
        .withColumn(
            "order",
            F.array_position(F.lit([kind.name for kind in KINDS]), F.col("kind")),
        )
        .withColumn("covered", F.zeroifnull(max_prev_end))
        .filter(is_base | (F.col("end") > F.col("covered")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, a possibly empty array of (kind, start, end)."""
    joined = docs.select(document_key()).join(
        find_pii_spans(docs, classifier), "key", "left"
    )
    spans = F.transform(
        "spans",
        lambda span: F.struct(*[span[n].alias(n) for n in ("kind", "start", "end")]),
    )
    return joined.select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``, keeping all rows and columns."""
    joined = to_keyed_documents(docs).join(
        find_pii_spans(docs, classifier), "key", "left"
    )
    spans = F.col("spans")
    text = F.col("document.text")

    def build_redacted_parts(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = utf32_bytes.substr(
                4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        def redact_span(span: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = slice_text(span["covered"], span["start"])
            return F.when(span["end"] > span["covered"], F.concat(gap, label))

        tail = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.array_append(F.transform(spans, redact_span), tail)

    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    redacted = F.concat_ws("", let(F.encode(text, "UTF-32"), build_redacted_parts))
    return replace_document_text(
        joined, F.when(spans.isNull(), text).otherwise(redacted)
    )


def _find_matches(kind: PiiKind) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        def to_struct(value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                index.alias("number"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                value.alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(values, to_struct)

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", kind.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), add_context)
