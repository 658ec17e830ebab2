"""Lenient numeric parsing and arithmetic that does not raise on bad data."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept '12d', '0x1p4' and 'NaN', and is slow on invalid input.
_DECIMAL_NOTATION = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
# These characters are safe to cast directly, and the length limit prevents double overflow.
_PLAIN_NUMBER_PATTERN = r"\A[0-9.]{0,300}\z"
_LONG_LIMIT = 2.0**63


def parse_double(text: Column) -> Column:
    """Parse text such as '1,250.5' or '1250E-2' as a finite double, or return null if invalid."""
    without_commas = F.replace(text, F.lit(","), F.lit(""))
    number = without_commas.try_cast("double")
    return F.when(
        without_commas.rlike(_DECIMAL_NOTATION) & (F.abs(number) < math.inf), number
    )


def parse_doubles(columns: Sequence[str]) -> Column:
    """Parse columns into an array with ``parse_double``, casting plain numbers as a fast path."""
    is_plain = F.concat_ws("", *columns).rlike(_PLAIN_NUMBER_PATTERN)
    cast_values = F.array(*[F.col(name).try_cast("double") for name in columns])
    return F.when(is_plain, cast_values).otherwise(
        F.transform(F.array(*columns), parse_double)
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return F.when(number < _LONG_LIMIT, number).try_cast("long")


def parse_long(text: Column) -> Column:
    """Parse a count via a double, so that '15.0' and '12.7' are also accepted."""
    return truncate_to_long(parse_double(text))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(denominator > 0, denominator)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for any 64-bit count."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_share(count: Column | str, share: Fraction) -> Column:
    """Compute ``ceil(count * share)`` with integers; with doubles, 7% of 100 rounds up to 8."""
    scaled = as_column(count) * share.numerator
    return integer_divide(scaled + (share.denominator - 1), share.denominator)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def try_sum_counts(column: str) -> Column:
    """Sum counts, returning null on 64-bit overflow or if any count is null (overflowed)."""
    return F.when(F.count(column) == F.count("*"), F.try_sum(column))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r, or null for a constant column, where ``corr`` raises in ANSI mode."""
    r = ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
