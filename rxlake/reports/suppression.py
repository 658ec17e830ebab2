"""Estimate the spending missing from the source because low-count rows are suppressed.

Claim counts are modelled as log-normal, left-truncated at the suppression threshold. Each prescriber
has their own log-scale mean (level), and sigma is shared across prescribers and years. The closer
the observed counts are to the threshold, the more suppressed rows are expected. Levels based on few
rows are noisy, so they are shrunk towards prescribers with similar row counts (empirical Bayes).

Suppressed rows are priced at the average of the prescriber's observed rows. Prescribers whose rows
are all suppressed cannot be estimated.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.drugs import is_brand
from rxlake.functions.money import sum_dollars
from rxlake.operators.joins import lookup_join
from rxlake.schemas import PROFILE_KEY, SUPPRESSION_THRESHOLD
from rxlake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prescribers are binned into cells by row count and mean distance above the threshold. Both bins
# are logarithmic, so the number of cells stays bounded as the data and claim counts grow.
_CELL_KEY = ["size_class", "excess_class"]

# Grid of levels, in standard deviations above the threshold. At the lowest, 1 row in 15 is observed.
_LEVELS = np.arange(-1.5, 12, 0.1)
_EM_ITERATIONS = 150


def estimate_suppressed(
    claims: DataFrame, suppressed_range: range = range(1, SUPPRESSION_THRESHOLD)
) -> DataFrame:
    """Estimate the suppressed rows, claims and cost for each prescriber and year.

    ``suppressed_range`` holds the claim counts that the source omits. Estimates are null only for
    prescribers with no rows at or above the threshold.
    """
    prescribers = materialize(_summarise_observed_claims(claims, suppressed_range.stop))
    cells = (
        prescribers.where(F.col("rows") > 0)
        .groupBy(_CELL_KEY)
        .agg(
            F.count("*").alias("prescribers"),
            *[F.avg(name).alias(name) for name in ("rows", "excess", "variance")],
        )
    )
    schema = f"{cells.select(_CELL_KEY).schema.toDDL()}, rows_per_row double, claims_per_row double"
    rates = cells.groupBy().applyInPandas(
        lambda pdf: _estimate_suppression_rates(pdf, suppressed_range), schema
    )

    suppressed_claims = F.col("rows") * F.col("claims_per_row")
    return lookup_join(prescribers, rates, _CELL_KEY, "left").select(
        *PROFILE_KEY,
        "reported_claims",
        "reported_cost",
        F.round(F.col("rows") * F.col("rows_per_row"), 4).alias("hidden_rows"),
        F.round(suppressed_claims, 4).alias("hidden_claims"),
        F.round(suppressed_claims * F.col("price"), 2).alias("hidden_cost"),
        F.round(suppressed_claims * F.col("brand_price"), 2).alias("hidden_brand_cost"),
    )


def _summarise_observed_claims(claims: DataFrame, threshold: int) -> DataFrame:
    """Compute the totals, average prices and cell key for each prescriber and year.

    ``excess`` is the mean log ratio of claim counts to the continuity-corrected threshold.
    """
    num_claims = F.col("total_claims")
    excess = F.when(num_claims >= threshold, F.log(num_claims / (threshold - 0.5)))
    price = F.col("total_drug_cost") / num_claims
    return (
        claims.groupBy(PROFILE_KEY)
        .agg(
            F.try_sum(num_claims).alias("reported_claims"),
            sum_dollars("total_drug_cost").alias("reported_cost"),
            F.avg(price).alias("price"),
            F.avg(F.when(is_brand(), price).otherwise(0)).alias("brand_price"),
            F.count(excess).alias("rows"),
            F.avg(excess).alias("excess"),
            F.var_pop(excess).alias("variance"),
        )
        .withColumn("size_class", F.floor(4 * F.log("rows")))
        .withColumn("excess_class", F.floor(20 * F.col("excess")))
    )


def _estimate_suppression_rates(
    cells: pd.DataFrame, suppressed_range: range
) -> pd.DataFrame:
    """Estimate the suppressed rows and claims per observed row for each cell."""
    sigma, posterior = _fit_levels(cells)

    # Bin edges between integer claim counts, in log-scale standard deviations from the threshold.
    edges = (
        np.log(
            (np.arange(suppressed_range.start, suppressed_range.stop + 1) - 0.5)
            / (suppressed_range.stop - 0.5)
        )
        / sigma
    )
    rates_by_level = (
        np.diff(_normal_cdf(edges - _LEVELS[:, None])) / _normal_cdf(_LEVELS)[:, None]
    )
    cell_rates = posterior @ rates_by_level
    return cells[_CELL_KEY].assign(
        rows_per_row=cell_rates.sum(axis=1),
        claims_per_row=cell_rates @ suppressed_range,
    )


def _fit_levels(cells: pd.DataFrame) -> tuple[float, np.ndarray]:
    """Fit the shared sigma and each cell's posterior over levels by expectation-maximisation."""
    num_prescribers = cells["prescribers"].to_numpy()
    avg_rows = cells["rows"].to_numpy()
    excess = cells["excess"].to_numpy()
    variance = cells["variance"].to_numpy()
    num_rows = num_prescribers * avg_rows
    design_matrix = np.column_stack([np.ones(len(cells)), np.log(avg_rows)])
    sum_squares = num_rows @ (variance + excess**2)
    log_prob_observed = np.log(_normal_cdf(_LEVELS))

    ss_within = num_rows @ variance
    sigma = math.sqrt(
        ss_within / (num_rows - num_prescribers).sum()
        if ss_within
        else sum_squares / num_rows.sum()
    )
    prior_mean, prior_variance = excess / sigma, 1.0
    for _ in range(_EM_ITERATIONS):
        sq_deviations = (_LEVELS - prior_mean[:, None]) ** 2
        neg_log_likelihood = (
            excess[:, None] / sigma - _LEVELS
        ) ** 2 / 2 + log_prob_observed
        log_posterior = -avg_rows[:, None] * neg_log_likelihood - sq_deviations / (
            2 * prior_variance
        )
        posterior = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)

        posterior_mean = posterior @ _LEVELS
        sqrt_weights = np.sqrt(num_prescribers)
        prior_mean = (
            design_matrix
            @ np.linalg.lstsq(
                design_matrix * sqrt_weights[:, None], posterior_mean * sqrt_weights
            )[0]
        )
        prior_variance = max(
            np.average(
                (posterior * sq_deviations).sum(axis=1), weights=num_prescribers
            ),
            0.01,
        )
        cross_term = num_rows @ (excess * posterior_mean)
        sigma = (
            2
            * sum_squares
            / (cross_term + math.sqrt(cross_term**2 + 4 * sum_squares * num_rows.sum()))
        )
    return sigma, posterior


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2
