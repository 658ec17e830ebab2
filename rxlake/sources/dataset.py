"""Readers for the data directory, which has one Parquet table per source or historical log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxlake import schemas
from rxlake.sources.columns import require_columns
from rxlake.sources.splits import SmallSplitReader

TABLES = {
    "raw_claims": schemas.RAW_CLAIMS,
    "reissued_claims": schemas.RAW_CLAIMS,
    "claim_updates": schemas.CLAIM_UPDATES,
    "claim_files": schemas.FILE_LINES,
    "quality_log": schemas.QUALITY_LOG,
    "model_runs": schemas.MODEL_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with ``schema``, raising on missing required columns instead of using nulls."""
    required_columns = [
        name for name in schema.names if name not in schemas.OPTIONAL_COLUMNS
    ]
    require_columns(spark.read.parquet(path), path, required_columns)
    return SmallSplitReader(spark).parquet(path, schema)


def read_table(
    spark: SparkSession, data_dir: str, name: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read a table from ``data_dir``, optionally filtered by file year."""
    df = read_parquet(spark, table_path(data_dir, name), TABLES[name])
    return df if years is None else df.filter(F.col("file_year").isin(list(years)))


def get_distinct_years(df: DataFrame, column: str = "year") -> list[int]:
    """Return the distinct years in ``column`` in ascending order."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
