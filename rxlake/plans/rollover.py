"""Yearly rollover: load the new year, evaluate the previous forecast and publish the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.models.forecast import publish_forecast, record_outcomes
from rxlake.plans.gold import load_gold
from rxlake.plans.silver import load_silver
from rxlake.settings import Settings
from rxlake.sources.dataset import get_distinct_years
from rxlake.sources.warehouse import Warehouse


def roll_over(warehouse: Warehouse, raw_df: DataFrame, year: int) -> DataFrame:
    """Update the warehouse through ``year`` and return all its forecasts. Idempotent.

    Earlier years are backfilled only if they lack profiles. Later years in ``raw_df`` are ignored.
    """
    earlier_years = get_distinct_years(
        raw_df.filter(F.col("file_year") < year), "file_year"
    )
    years_to_load = [
        *sorted(set(earlier_years) - set(warehouse.gold.base.periods())),
        year,
    ]
    load_silver(
        warehouse, raw_df.filter(F.col("file_year").isin(years_to_load)), years_to_load
    )
    load_gold(warehouse, years_to_load)

    settings = Settings(year - 1, year)
    profiles_df = warehouse.gold.read(settings.years)
    record_outcomes(warehouse, profiles_df, year)
    publish_forecast(warehouse, profiles_df, settings)
    return warehouse.forecasts.read()
