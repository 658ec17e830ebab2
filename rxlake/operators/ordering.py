"""Exact running totals, row numbers, ranks and quantiles within groups of any size.

A window partitioned by year would sort the whole year in one task. These operators instead
range-partition the rows evenly by sort order and evaluate windows within each partition. An extra
carrier row per group supplies values from other partitions, so each task handles one partition.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.numbers import ceil_share
from rxlake.operators.sizing import get_partition_count_override
from rxlake.sources.scratch import materialize

MEDIAN = Fraction(1, 2)
DECILES = [Fraction(i, 10) for i in range(1, 10)]

_GROUP = "_group"
_SLICE = "_slice"
_CARRIER = "_carrier"


def add_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    partition_filter: Column | None = None,
    **measures: Column,
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``overall_<name>`` (group total).

    ``order_by`` should be unique within a group, since tied rows land in the same partition.
    ``partition_filter`` skips partitions in which no group satisfies it. It can reference
    ``<name>`` (the group's subtotal in the partition), ``running_<name>`` (its sum over preceding
    partitions) and ``overall_<name>``.
    """
    partitioned_df = _materialize_range_partitions(rows, groups, order_by)
    subtotals_df = partitioned_df.groupBy(_SLICE, _GROUP).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        "*",
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"overall_{name}") for name in measures],
    )
    values_df = partitioned_df.withColumns(
        {f"running_{name}": measure for name, measure in measures.items()}
    )
    if partition_filter is not None:
        # Safe to broadcast: at most one row per partition.
        partition_ids_df = F.broadcast(
            offsets_df.filter(partition_filter).select(_SLICE).distinct()
        )
        values_df = values_df.join(partition_ids_df, _SLICE, "left_semi")

    running_window = (
        Window.partitionBy(_SLICE, _GROUP)
        .orderBy(F.desc(_CARRIER), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_columns = [
        f"{prefix}_{name}" for prefix in ("running", "overall") for name in measures
    ]
    totals = {name: F.sum(name).over(running_window) for name in total_columns}
    return _over_slices(values_df, offsets_df.drop(*measures), totals)


def add_next_value(
    rows: DataFrame, groups: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the next greater ``value_col`` in each group as ``name``. Values must be distinct."""
    partitioned_df = _materialize_range_partitions(rows, groups, [value_col])
    next_minimum = F.lead(value_col).over(Window.partitionBy(_GROUP).orderBy(_SLICE))
    minimums_df = partitioned_df.groupBy(_SLICE, _GROUP).agg(
        F.min(value_col).alias(value_col)
    )
    boundaries_df = minimums_df.withColumn(value_col, next_minimum).filter(
        F.col(value_col).isNotNull()
    )
    window = Window.partitionBy(_SLICE, _GROUP).orderBy(value_col)
    return _over_slices(
        partitioned_df, boundaries_df, {name: F.lead(value_col).over(window)}
    )


def add_row_number(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` (the 1-based row number within the group) and ``group_size``."""
    return add_running_totals(
        rows, groups, order_by, places=F.lit(1)
    ).withColumnsRenamed({"running_places": "position", "overall_places": "group_size"})


def rank_distinct_values(
    rows: DataFrame, groups: Sequence[str], value_col: str, near: Fraction | None = None
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct value in a group.

    Values are aggregated before sorting, so frequent values do not cause skew. ``group_size`` is
    the sum of the three counts. If ``near`` is set, only partitions containing that quantile for
    at least one group are ranked.
    """
    counts_df = rows.groupBy(*groups, value_col).agg(F.count("*").alias("equal"))
    running_count = F.col("running_rows_seen")
    group_size = F.col("overall_rows_seen")
    has_quantile = (
        (ceil_share(group_size, near) - running_count).between(1, F.col("rows_seen"))
        if near
        else None
    )
    return add_running_totals(
        counts_df, groups, [value_col], has_quantile, rows_seen=F.col("equal")
    ).select(
        *groups,
        value_col,
        (running_count - F.col("equal")).alias("below"),
        "equal",
        (group_size - running_count).alias("above"),
        group_size.alias("group_size"),
    )


def is_quantile_value(probability: Fraction) -> Column:
    """Check if a ``rank_distinct_values`` row covers ascending rank ``ceil(n * probability)``."""
    position = ceil_share("group_size", probability) - F.col("below")
    return position.between(1, F.col("equal"))


def exact_quantiles(
    rows: DataFrame,
    groups: Sequence[str],
    value_col: str,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Return ``quantiles`` per group: an ascending array of one observed value per probability."""
    n_matches = sum(
        is_quantile_value(probability).cast("int") for probability in probabilities
    )
    return (
        rank_distinct_values(rows, groups, value_col)
        .select(
            *groups, F.explode(F.array_repeat(value_col, n_matches)).alias(value_col)
        )
        .groupBy(*groups)
        .agg(F.sort_array(F.collect_list(value_col)).alias("quantiles"))
    )


def _materialize_range_partitions(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize ``rows`` so all readers see the same sampled boundaries.

    Repartitions the result if the session has too few shuffle partitions to keep each one small.
    """
    helper_columns = {
        _GROUP: F.struct(*groups) if groups else F.lit(0),
        _SLICE: F.spark_partition_id(),
    }
    partitioned_df = materialize(
        rows.repartitionByRange(*groups, *order_by).withColumns(helper_columns)
    )
    if n_partitions := get_partition_count_override(partitioned_df):
        return materialize(
            partitioned_df.repartitionByRange(
                n_partitions, *groups, *order_by
            ).withColumns(helper_columns)
        )
    return partitioned_df


def _over_slices(
    sliced: DataFrame, carriers: DataFrame, windows: dict[str, Column]
) -> DataFrame:
    """Evaluate windows over each range partition and its carrier rows, one task per partition."""
    combined_df = sliced.withColumn(_CARRIER, F.lit(False)).unionByName(
        carriers.withColumn(_CARRIER, F.lit(True)), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        max(len(sliced.inputFiles()), 1), _SLICE
    )
    return (
        partitioned_df.withColumns(windows)
        .filter(~F.col(_CARRIER))
        .drop(_SLICE, _GROUP, _CARRIER)
    )
