"""Normalisation of raw text columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(value: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, (value.contains(substring) for substring in substrings))


def clean_text(value: Column) -> Column:
    """Trim spaces, collapse ASCII whitespace to single spaces, and turn empty strings into null."""
    trimmed = F.trim(value)
    return F.when(trimmed != "", F.regexp_replace(trimmed, r"\s+", " "))


def clean_texts(columns: Sequence[str]) -> Column:
    """Return the columns as an array with ``clean_text`` applied, skipping already clean rows.

    Most rows are clean, and one check covers the whole row: when values are joined with spaces, a
    padded or empty value produces two consecutive spaces.
    """
    texts = F.array(*columns)
    concatenated = F.concat_ws(" ", F.lit("."), *columns, F.lit("."))
    needs_cleaning = concatenated.rlike(r"[\t-\r]") | concatenated.contains("  ")
    return F.when(needs_cleaning, F.transform(texts, clean_text)).otherwise(texts)


def is_blank(value: Column) -> Column:
    """Check whether the value is empty or contains only ASCII whitespace."""
    return value.rlike(r"\A\s*\z")
