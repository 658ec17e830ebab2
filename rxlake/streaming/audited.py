"""Streaming loads that, like the silver stage, finish with an audit of the loaded data.

The duplicate check needs all rows for a year, so years are audited once per run rather than per
micro-batch. A year needs an audit whenever its input row count differs from the audited count,
which also covers a run that was interrupted before its audit.
"""

from pyspark.sql import functions as F

from rxlake.claims.quality import audit_load
from rxlake.plans.silver import log_quality_results
from rxlake.schemas import RAW_CLAIMS
from rxlake.sources.warehouse import Warehouse
from rxlake.streaming.jobs import Stream, bronze_stream, drain, gold_stream


def load_claims(stream: Stream, warehouse: Warehouse, inbox: str) -> None:
    """Process pending raw claims with the silver or gold stream, then audit years with new rows."""
    # List the files before streaming, so any that arrive mid-run are deferred to the next audit.
    raw_df = warehouse.spark.read.schema(RAW_CLAIMS).parquet(
        inbox, recursiveFileLookup=True
    )
    drain(stream(warehouse, inbox))

    row_counts_df = raw_df.groupBy(F.lit(inbox), "file_year").count().dropna()
    if unaudited_counts := sorted(
        row_counts_df.exceptAll(warehouse.stream_audits.read()).collect()
    ):
        years = [row.file_year for row in unaudited_counts]
        source_df = raw_df.filter(F.col("file_year").isin(years))
        log_quality_results(
            warehouse, audit_load(source_df, warehouse.silver.read(years), years)
        )
        warehouse.stream_audits.append_records(unaudited_counts)


def load_files(warehouse: Warehouse, landing: str) -> None:
    """Load CSV files from the landing zone through bronze, silver and gold, then audit the load."""
    drain(bronze_stream(warehouse, landing))
    load_claims(gold_stream, warehouse, warehouse.bronze_arrivals.location)
