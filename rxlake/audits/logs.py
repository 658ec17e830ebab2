"""Queries over the data quality log and the experiment log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.models.baseline import BASELINE
from rxlake.operators.ordering import add_running_totals, add_row_number

CHECK_KEY = ["file_year", "stage", "check_name"]
EXPERIMENT_KEY = ["feature_year", "label_year", "states"]


def list_history(quality_log: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the check results for the given years, numbered from newest to oldest."""
    # The unique tie-breaker spreads large groups of exact duplicates across tasks to avoid skew.
    results = quality_log.filter(F.col("file_year").isin(list(years))).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered = add_row_number(results, [], [F.desc("checked_at"), *CHECK_KEY, "copy"])
    return numbered.select(F.col("position").alias("row_no"), *quality_log.columns)


def get_latest_status(quality_log: DataFrame) -> DataFrame:
    """Return each check's latest result and its status relative to the previous run."""
    results = quality_log.distinct()
    totals = results.groupBy(CHECK_KEY).agg(
        F.count("*").alias("runs"), F.count_if(~F.col("passed")).alias("failures")
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("age") == rank, F.col(column)))

    latest_failed = ~value_at_rank(1, "passed")
    previous_failed = ~value_at_rank(2, "passed")
    status = (
        F.when(latest_failed & previous_failed, "still_failing")
        .when(latest_failed, "newly_failing")
        .when(previous_failed, "recovered")
        .otherwise("passing")
    )
    # Filtering on the row number lets Spark keep only two results per check before the shuffle.
    recency_window = Window.partitionBy(CHECK_KEY).orderBy(F.desc("checked_at"))
    latest_status = (
        results.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= 2)
        .groupBy(CHECK_KEY)
        .agg(
            value_at_rank(1, "checked_at").alias("latest_at"),
            value_at_rank(1, "check_value").alias("latest_value"),
            value_at_rank(2, "check_value").alias("previous_value"),
            status.alias("status"),
        )
    )
    return totals.join(latest_status, CHECK_KEY)


def find_failure_streaks(quality_log: DataFrame) -> DataFrame:
    """Find each check's streaks of consecutive failures, with the recovery time if any."""
    passed = F.col("passed")
    results = quality_log.distinct()
    with_totals = add_running_totals(
        results, CHECK_KEY, ["checked_at"], passes=passed.cast("int")
    )
    # Gaps and islands: a failure streak and the pass that ends it share a count of prior passes.
    prior_passes = F.col("running_passes") - passed.cast("int")
    failed_at = F.when(~passed, F.col("checked_at"))
    return (
        with_totals.groupBy(*CHECK_KEY, prior_passes.alias("streak"))
        .agg(
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failed_runs"),
            F.max(F.when(~passed, F.col("check_value"))).alias("worst_value"),
            F.max(F.when(passed, F.col("checked_at"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("streak")
    )


def build_leaderboard(model_runs: DataFrame) -> DataFrame:
    """Return the best completed run per model and experiment, with precision gain over baseline."""
    precision = F.col("precision_at_top_10pct")
    auroc = F.col("auroc")
    completed_runs = model_runs.dropna(subset=[*EXPERIMENT_KEY, "model_name"]).filter(
        precision.between(0, 1) & auroc.between(0, 1)
    )
    sort_key = F.struct(-precision, -auroc, "run_id")
    leaderboard = completed_runs.groupBy(*EXPERIMENT_KEY, "model_name").agg(
        F.count("*").alias("runs"),
        F.avg(auroc).alias("mean_auroc"),
        F.min_by("run_id", sort_key).alias("best_run_id"),
        F.max(precision).alias("best_precision"),
        F.min_by(auroc, sort_key).alias("best_run_auroc"),
    )
    precision_if_baseline = F.when(
        F.col("model_name") == BASELINE, F.col("best_precision")
    )
    baseline_precision = F.max(precision_if_baseline).over(
        Window.partitionBy(EXPERIMENT_KEY)
    )
    return leaderboard.withColumn(
        "gain_over_baseline", F.col("best_precision") - baseline_precision
    )
