"""Memoization of constant column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions a function returns for the lifetime of the SparkContext.

    Every operator in an expression takes several JVM calls, which adds up to seconds for the rules
    used by nearly every job and streaming batch. Only expressions are cached, not data.
    """

    @lru_cache(maxsize=16)
    def build_cached(spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
