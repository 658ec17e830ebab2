"""Deterministic dollar sums that do not depend on row order.

Summing dollars as doubles gives rounding errors that vary with partitioning, enough to move a
prescriber across a cutoff between runs. Amounts are therefore summed as whole microdollars stored
in doubles. This is exact for sums of cents up to about 10^11 dollars and as accurate as a plain sum
beyond that, does not overflow on extreme outliers, and is far cheaper than high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.functions.numbers import as_column

MICROS_PER_DOLLAR = 1e6
_MICROS_PER_CENT = 1e4


def to_micros(dollars: Column | str) -> Column:
    return F.rint(as_column(dollars) * MICROS_PER_DOLLAR)


def from_micros(micros: Column) -> Column:
    """Convert microdollars to dollars, rounded half up to cents. Null becomes 0."""
    return F.round(F.coalesce(micros, F.lit(0.0)) / _MICROS_PER_CENT) / 100


def to_cents(dollars: Column | str) -> Column:
    """Convert an already rounded dollar amount to whole cents."""
    return F.rint(as_column(dollars) * 100)


def round_dollars(dollars: Column | str) -> Column:
    return from_micros(to_micros(dollars))


def sum_dollars(dollars: Column | str, where: Column | None = None) -> Column:
    """Sum dollars over all rows or those matching ``where``, rounded to cents; 0 if empty."""
    micros = to_micros(dollars)
    return from_micros(F.sum(micros if where is None else F.when(where, micros)))
