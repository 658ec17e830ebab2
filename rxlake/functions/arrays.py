"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(edges: Column, value: Column, max_edges: int) -> Column:
    """Count edges below ``value`` by binary search over at most ``max_edges`` ascending edges."""
    steps = [1 << bit for bit in reversed(range(max_edges.bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(edges, count + step - 1) < value, count + step).otherwise(
            count
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
