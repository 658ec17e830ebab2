"""Aggregation on high-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality keys, or return the distinct keys if no aggregates are given.

    Spark first probes a small code-generated hash map, which only helps when there are few groups.
    It skips that map for keys containing a struct, so the last key column is wrapped in one.
    """
    *leading_keys, last_key = keys
    group_cols = [*leading_keys, F.struct(last_key).alias("_wrapped")]
    grouped_df = (
        df.groupBy(group_cols).agg(*aggregates)
        if aggregates
        else df.select(group_cols).distinct()
    )
    return grouped_df.select(
        *leading_keys, "_wrapped.*", *grouped_df.columns[len(keys) :]
    )
