"""Warehouse seeding for jobs that modify an existing silver table."""

from rxlake.layers import DataFolder
from rxlake.plans.silver import write_silver
from rxlake.sources.dataset import get_distinct_years
from rxlake.sources.warehouse import Warehouse


def create_silver_warehouse(data: DataFolder) -> tuple[Warehouse, list[int]]:
    """Return a scratch warehouse seeded with the folder's cleaned claims, and the years loaded."""
    warehouse = data.new_warehouse()
    raw_df = data.raw()
    years = get_distinct_years(raw_df, "file_year")
    write_silver(warehouse, raw_df, years)
    return warehouse, years
