"""Partition sizing for cases AQE cannot resize: caches, heavy blocks and aggregations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.session import create_isolated_session
from rxlake.sources.scratch import materialize, spool
from rxlake.sources.splits import bind_to_session

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# One million claims take about 400 MB in a hash map. Materialization also has a cost, so results
# are only materialized for resizing when their partitions would be well above the target size.
_MOST_GROUPED_ROWS = 1_500_000
_AIMED_GROUPED_ROWS = 500_000

# Runs of consecutive rows compress well; this many runs per task still keeps tasks balanced.
_RUNS_PER_TASK = 500


def estimate_num_partitions(
    materialized_df: DataFrame, rows_per_task: int = 250_000
) -> int:
    """Estimate partitions from the row count: at least one per core, up to the shuffle setting."""
    spark = materialized_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    max_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if max_partitions <= n_cores:
        return max_partitions
    return min(
        max(n_cores, math.ceil(materialized_df.count() / rows_per_task)), max_partitions
    )


def partition_scan(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the scan in partitions small enough to aggregate, along with its row count.

    Partial aggregation holds a task's rows in a hash map, and each task reads at least one whole
    row group. If any partition is too large, runs of consecutive rows are spread across more tasks.
    Runs are assigned by position, so row order must be stable across retries, as in file scans.
    """
    # Safe to collect: one row per partition.
    partition_sizes = [
        size for _, size in scan_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    n_rows = sum(partition_sizes)
    if max(partition_sizes, default=0) <= _MOST_GROUPED_ROWS:
        return scan_df, n_rows
    run_length = math.ceil(_AIMED_GROUPED_ROWS / _RUNS_PER_TASK)
    run_id = F.floor(F.monotonically_increasing_id() / run_length)
    return scan_df.repartition(math.ceil(n_rows / _AIMED_GROUPED_ROWS), run_id), n_rows


def bound_partition_size(
    df: DataFrame, n_input_rows: int, small_result: bool = False
) -> DataFrame:
    """Limit the partition size of an aggregation or join over ``n_input_rows`` to avoid spills.

    AQE coalesces an aggregation's shuffle partitions but never splits them. If the session has too
    few, the result is materialized eagerly with more partitions. Otherwise it stays lazy.
    A ``small_result`` is cheap to materialize, so it is resized at a lower threshold.
    """
    max_partition_rows = _AIMED_GROUPED_ROWS if small_result else _MOST_GROUPED_ROWS
    if _fits_shuffle_partitions(df.sparkSession, n_input_rows, max_partition_rows):
        return df
    return materialize_aggregation(df, n_input_rows)


def materialize_aggregation(df: DataFrame, n_input_rows: int) -> DataFrame:
    """Materialize an aggregation using enough shuffle partitions for ``n_input_rows``."""
    spark = df.sparkSession
    if _fits_shuffle_partitions(spark, n_input_rows, _AIMED_GROUPED_ROWS):
        return materialize(df)
    n_partitions = str(math.ceil(n_input_rows / _AIMED_GROUPED_ROWS))
    isolated_session = create_isolated_session(
        spark,
        {
            _SHUFFLE_PARTITIONS_SETTING: n_partitions,
            _AQE_INITIAL_PARTITIONS_SETTING: n_partitions,
        },
    )
    return bind_to_session(spool(bind_to_session(df, isolated_session)), spark)


def get_partition_count_override(materialized_df: DataFrame) -> int | None:
    """Return the required partition count, or None if the session's shuffle partitions suffice."""
    n_rows = materialized_df.count()
    if _fits_shuffle_partitions(
        materialized_df.sparkSession, n_rows, _MOST_GROUPED_ROWS
    ):
        return None
    return math.ceil(n_rows / _AIMED_GROUPED_ROWS)


def _fits_shuffle_partitions(
    spark: SparkSession, n_rows: int, rows_per_partition: int
) -> bool:
    n_partitions = int(
        spark.conf.get(_AQE_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )
    return n_rows <= n_partitions * rows_per_partition
