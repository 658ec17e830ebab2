"""Command-line interface for running pipeline stages, streams and queries. See ``--help``."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.catalog import get_all_queries, describe_query, get_warehouse_queries
from rxlake.layers import RegionError, StoredLayers
from rxlake.models.run_log import as_comparison
from rxlake.plans.bronze import load_bronze
from rxlake.plans.gold import load_gold, refresh_profiles
from rxlake.plans.load import run_all
from rxlake.plans.model import run_models
from rxlake.plans.rollover import roll_over
from rxlake.plans.silver import load_silver, merge_updates, quarantine_rejects
from rxlake.schemas import CLAIM_UPDATES
from rxlake.session import start_session
from rxlake.settings import NATIONAL, Settings
from rxlake.sources import folders
from rxlake.sources.columns import MissingColumnsError
from rxlake.sources.dataset import read_parquet
from rxlake.sources.scratch import scratch_scope
from rxlake.sources.warehouse import Warehouse
from rxlake.streaming import audited, jobs
from rxlake.streaming.jobs import drained

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 100

# Only these commands ingest data, so only they may create a new warehouse.
LOADING_COMMANDS = ("run", "bronze", "stream")

STREAMS = {
    "files": audited.load_files,
    "bronze": drained(jobs.bronze_stream),
    "silver": partial(audited.load_claims, jobs.silver_stream),
    "gold": partial(audited.load_claims, jobs.gold_stream),
    "updates": drained(jobs.update_stream),
    "feed-quality": drained(jobs.feed_quality_stream),
}


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.command not in LOADING_COMMANDS and not folders.exists(
        spark, args.warehouse
    ):
        raise FileNotFoundError(f"no warehouse at {args.warehouse}")
    return Warehouse(spark, args.schema, args.warehouse, args.shards)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.feature_year, args.label_year or args.feature_year + 1, args.states
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every stage, from the CSV files to the logged model comparison."""
    return run_all(
        _warehouse(spark, args), args.landing, _build_settings(args), args.resume
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV files into one bronze table per year."""
    return load_bronze(_warehouse(spark, args), args.landing, args.years, args.states)


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and audit bronze rows for the given years, overwriting those years in silver."""
    warehouse = _warehouse(spark, args)
    return load_silver(warehouse, warehouse.read_bronze(args.years), args.years)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine rejected bronze rows for the given years and count them by reason."""
    warehouse = _warehouse(spark, args)
    quarantine_rejects(warehouse, warehouse.read_bronze(args.years), args.years)
    rejected = warehouse.quarantine.read(args.years)
    return rejected.groupBy("file_year", "reasons").count().orderBy(F.desc("count"))


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild prescriber profiles from silver for the given years."""
    warehouse = _warehouse(spark, args)
    load_gold(warehouse, args.years)
    return warehouse.gold.read(args.years).groupBy("year").count().orderBy("year")


def _models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the models on the gold table and log their runs."""
    layers = StoredLayers(_warehouse(spark, args), _build_settings(args))
    return as_comparison(run_models(layers.output(), layers.settings))


def _rollover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a new year from bronze, evaluate its forecast, and forecast the next year."""
    warehouse = _warehouse(spark, args)
    raw = warehouse.read_bronze([args.year - 1, args.year])
    flagged_by_year = (
        roll_over(warehouse, raw, args.year).filter("flagged").groupBy("forecast_year")
    )
    metrics = flagged_by_year.agg(
        F.count("*").alias("flagged"), F.avg("outcome").alias("precision")
    )
    return metrics.orderBy("forecast_year")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge claim updates into silver and refresh the affected profiles."""
    warehouse = _warehouse(spark, args)
    updates = read_parquet(spark, args.updates, CLAIM_UPDATES)
    refresh_profiles(warehouse, merge_updates(warehouse, updates))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact merged updates and small files in silver and gold."""
    warehouse = _warehouse(spark, args)
    for table in (warehouse.silver, warehouse.gold):
        table.compact(args.years)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process files added to a folder since the last run, optionally polling for more."""
    while True:
        with scratch_scope():
            STREAMS[args.stream](_warehouse(spark, args), args.inbox)
        if args.every is None:
            return
        time.sleep(args.every)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run an audit, a report or a model on the stored tables."""
    layers = StoredLayers(_warehouse(spark, args), _build_settings(args))
    result = get_warehouse_queries()[args.name](spark, layers)
    return result.write.parquet(args.output) if args.output else result


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a query on a data folder."""
    result = get_all_queries()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    tables, years, model_years, states, output = parent_parsers
    tables.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    tables.add_argument(
        "--schema", default="rxlake", help="catalog schema of the tables"
    )
    tables.add_argument(
        "--shards", type=int, default=1, help="partitions per year in new tables"
    )
    years.add_argument("--years", type=int, nargs="+", default=NATIONAL.years)
    model_years.add_argument("--feature-year", type=int, default=NATIONAL.feature_year)
    model_years.add_argument(
        "--label-year", type=int, help="default: the year after the feature year"
    )
    states.add_argument(
        "--states", nargs="+", help="state codes as delivered; default: all"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        prog="rxlake", description="Prescription-claims analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    landing_help = (
        "landing folder, or a path with a placeholder such as raw/claims_{year}.csv"
    )
    run_parser = add_command("run", _run, tables, model_years, states)
    run_parser.add_argument("landing", help=landing_help)
    run_parser.add_argument(
        "--resume", action="store_true", help="continue the latest load"
    )
    add_command("bronze", _bronze, tables, years, states).add_argument(
        "landing", help=landing_help
    )
    add_command("silver", _silver, tables, years)
    add_command("quarantine", _quarantine, tables, years)
    add_command("gold", _gold, tables, years)
    add_command("models", _models, tables, model_years, states)
    add_command("rollover", _rollover, tables).add_argument(
        "year", type=int, help="the newest year"
    )
    add_command("merge", _merge, tables).add_argument(
        "updates", help="Parquet file or folder"
    )
    add_command("compact", _compact, tables).add_argument(
        "--years", type=int, nargs="+"
    )

    stream_parser = add_command("stream", _stream, tables)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("inbox", help="folder in which files arrive")
    stream_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running"
    )

    name_kwargs = {"metavar": "name", "help": "see the list command"}
    report_parser = add_command("report", _report, tables, model_years, states, output)
    report_parser.add_argument("name", choices=get_warehouse_queries(), **name_kwargs)
    query_parser = add_command("query", _query, output)
    query_parser.add_argument("name", choices=get_all_queries(), **name_kwargs)
    query_parser.add_argument("data", help="folder of Parquet tables")
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {describe_query(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxlake").setLevel(logging.INFO)
    with scratch_scope():
        try:
            result = args.run(start_session(), args)
        except (FileNotFoundError, MissingColumnsError, RegionError) as error:
            raise SystemExit(f"rxlake: {error}") from error
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
