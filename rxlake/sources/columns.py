"""Case-insensitive validation of required columns in source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxlake.schemas import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when source data is missing required columns."""


def has_column(df: DataFrame, name: str) -> bool:
    return name in (column.lower() for column in df.columns)


def require_columns(
    df: DataFrame, source: str, columns: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``MissingColumnsError`` naming ``source`` if ``df`` lacks any of ``columns``."""
    missing = [name for name in columns if not has_column(df, name)]
    if missing:
        raise MissingColumnsError(f"missing from {source}: {', '.join(missing)}")
