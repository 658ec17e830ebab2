"""Transform raw text rows into silver claims: rename, cast, normalise, validate, deduplicate."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake import schemas
from rxlake.functions.numbers import truncate_to_long, parse_doubles
from rxlake.functions.reuse import built_once
from rxlake.functions.text import clean_texts
from rxlake.operators.grouping import aggregate_high_cardinality
from rxlake.operators.sieve import split_by_bloom_filter
from rxlake.operators.sizing import bound_partition_size
from rxlake.sources.columns import has_column, require_columns
from rxlake.sources.scratch import spool

_UPPERCASE_COLUMNS = ["state", "brand_name", "generic_name"]

# Columns used by the validation rules, followed by the remaining detail columns.
_VALIDATED_COLUMNS = (
    "npi",
    "brand_name",
    "generic_name",
    "total_claims",
    "total_drug_cost",
)
DETAIL_COLUMNS = tuple(
    field.name for field in schemas.CLAIM_FIELDS if field.name not in _VALIDATED_COLUMNS
)


def clean_claims(raw: DataFrame) -> DataFrame:
    """Return valid, deduplicated silver rows. Distinct rows that share a key are all kept."""
    return deduplicate_claims(get_valid_claims(raw))


def clean_claims_on_disk(raw: DataFrame) -> DataFrame:
    """Like ``clean_claims``, but stage on disk and shuffle only hashes and candidate duplicates.

    Candidates are compared on all columns. The remaining rows keep their input order, which
    usually compresses better and makes grouping by prescriber cheaper.
    """
    # Grouping normalises -0.0 to 0.0; adding zero does the same for rows that are not grouped.
    double_cols = [
        field.name for field in schemas.CLAIM_FIELDS if field.kind == schemas.DOUBLE
    ]
    claims = spool(
        get_valid_claims(raw).withColumns(
            {name: F.col(name) + 0.0 for name in double_cols}
        )
    )
    row_hash = F.xxhash64(*claims.columns)
    duplicate_hashes = (
        claims.groupBy(row_hash.alias("digest")).count().filter(F.col("count") > 1)
    )
    duplicate_hashes = bound_partition_size(
        duplicate_hashes.select("digest"), claims.count()
    )
    candidates, unique = split_by_bloom_filter(claims, row_hash, duplicate_hashes)
    return unique.unionByName(deduplicate_claims(candidates))


def get_valid_claims(raw: DataFrame) -> DataFrame:
    """Return the typed rows that pass every validation rule, including duplicates."""
    return cast_claims(raw).filter(is_valid())


def reject_claims(raw: DataFrame) -> DataFrame:
    """Return the invalid rows in raw form, with comma-separated rejection ``reasons``."""
    raw_cols = schemas.RAW_CLAIMS.names
    return (
        cast_claims(raw, keep=raw_cols, details=())
        .filter(~is_valid())
        .select(*raw_cols, rejection_reasons().alias("reasons"))
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return each distinct typed row with its occurrence count, ``copies``, and ``valid`` flag."""
    return deduplicate_claims(cast_claims(raw), copies=F.count("*")).withColumn(
        "valid", is_valid()
    )


def filter_states(raw: DataFrame, states: Sequence[str] | None) -> DataFrame:
    """Keep rows whose raw state code exactly matches one of ``states``, or all if none is given."""
    if not states:
        return raw
    if not has_column(raw, schemas.RAW_STATE):
        return raw.filter(F.lit(False))
    return raw.filter(F.col(schemas.RAW_STATE).isin(list(states)))


def cast_claims(
    raw: DataFrame, keep: Sequence[str] = (), details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Cast raw rows to the silver schema and append the ``keep`` columns.

    Unparseable numbers become null. Columns not needed for validation are read and returned only
    if listed in ``details``.
    """
    require_columns(raw, "the raw claims")
    arrays, typed_row = _build_cast_expressions(tuple(details))
    # Catalyst would push downstream filters below a plain projection and re-parse the row for
    # every predicate. A generator blocks predicate pushdown on its output, while filters on the
    # year or on raw columns are still pushed down to the scan.
    typed_columns = F.inline(F.array(typed_row))
    return raw.withColumns(arrays).select(
        typed_columns, F.col("file_year").alias("year"), *keep
    )


def deduplicate_claims(claims: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per distinct claim, computing ``aggregations`` over its duplicates.

    Partial aggregation removes duplicates before the shuffle, which is keyed on the whole row, so
    neither a high-volume prescriber nor a heavily duplicated row causes skew.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return aggregate_high_cardinality(claims, schemas.SILVER.names, *agg_exprs)


@built_once
def has_claim_key() -> Column:
    """Return whether a typed row has a valid NPI, a brand name and a generic name; never null."""
    return _passes_rules("bad_npi", "no_brand_name", "no_generic_name")


@built_once
def is_valid() -> Column:
    """Return whether a typed row has a claim key, claim count > 0 and cost >= 0; never null."""
    return _passes_rules(*_validation_rules())


@built_once
def rejection_reasons() -> Column:
    """Return the comma-separated names of the rules a typed row fails; empty for a valid row."""
    return F.concat_ws(
        ",", *[F.when(~_passes_rules(reason), reason) for reason in _validation_rules()]
    )


@built_once
def _validation_rules() -> dict[str, Column]:
    """Return the conditions a typed row must satisfy, keyed by rejection reason."""
    return {
        "bad_npi": F.col("npi").rlike(r"\A[0-9]{10}\z"),
        "no_brand_name": F.col("brand_name").isNotNull(),
        "no_generic_name": F.col("generic_name").isNotNull(),
        "bad_claims": F.col("total_claims") > 0,
        "bad_cost": F.col("total_drug_cost") >= 0,
    }


def _passes_rules(*rules: str) -> Column:
    return F.coalesce(
        reduce(and_, [_validation_rules()[name] for name in rules]), F.lit(False)
    )


@built_once
def _build_cast_expressions(
    details: tuple[str, ...],
) -> tuple[dict[str, Column], Column]:
    """Build arrays of cleaned strings and parsed numbers, and a typed struct that reads from them.

    The array functions deliberately exclude this step from whole-stage code generation. Fused with
    adjacent operators, it compiles to one huge method with many rarely taken branches, which the
    JVM is slow to optimise; on a few million rows that took up to twice the CPU time.
    """
    fields = [
        field
        for field in schemas.CLAIM_FIELDS
        if field.name in (*_VALIDATED_COLUMNS, *details)
    ]
    text_cols = [
        field.raw
        for field in fields
        if field.kind == schemas.TEXT and field.name != "npi"
    ]
    numeric_cols = [field.raw for field in fields if field.kind != schemas.TEXT]

    def cast_field(field: schemas.ClaimField) -> Column:
        if field.raw in numeric_cols:
            number = F.get("_numbers", numeric_cols.index(field.raw))
            return truncate_to_long(number) if field.kind == schemas.LONG else number
        if field.raw in text_cols:
            text = F.get("_texts", text_cols.index(field.raw))
            return F.upper(text) if field.name in _UPPERCASE_COLUMNS else text
        return F.trim(field.raw)

    arrays = {"_texts": clean_texts(text_cols), "_numbers": parse_doubles(numeric_cols)}
    return arrays, F.struct(*[cast_field(field).alias(field.name) for field in fields])
