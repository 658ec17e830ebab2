"""Helpers for building small test inputs and comparing Spark results against DuckDB.

All prescribers and drugs built here are synthetic.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxlake import schemas
from rxlake.catalog import get_all_queries
from rxlake.operators.joins import BROADCAST_LIMIT_SETTING
from rxlake.sources.dataset import TABLES, table_path
from rxlake.sources.literals import create_local_dataframe
from rxlake.specs import build_statement

START = datetime(2025, 6, 1, tzinfo=UTC)

# Force small inputs through the large-data code paths: multiple partitions and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    BROADCAST_LIMIT_SETTING: "-1",
}


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def npi(number):
    return f"{number:010d}"


def claim(
    who=1,
    year=2023,
    brand="Brandol",
    generic="Genol",
    claims="20",
    cost="100.00",
    **raw,
):
    """Build a raw claim record with valid defaults that the arguments can override."""
    return {
        "prscrbr_npi": npi(who) if isinstance(who, int) else who,
        "prscrbr_last_org_name": "Example",
        "prscrbr_first_name": "Pat",
        "prscrbr_city": "Testville",
        "prscrbr_state_abrvtn": "CT",
        "prscrbr_type": "Heart Care",
        "brnd_name": brand,
        "gnrc_name": generic,
        "tot_clms": claims,
        "tot_30day_fills": "21.5",
        "tot_day_suply": "600",
        "tot_drug_cst": cost,
        "tot_benes": "11",
        "ge65_tot_clms": None,
        "file_year": year,
        **raw,
    }


def update(update_id, day, withdrawn=False, delay=timedelta(0), **fields):
    issued_at = START + timedelta(days=day)
    return {
        "update_id": update_id,
        "issued_at": issued_at,
        "received_at": issued_at + delay,
        "withdrawn": withdrawn,
        **claim(**({"claims": None, "cost": None} if withdrawn else {}), **fields),
    }


def csv_text(claims, columns=schemas.RAW_TEXT_COLUMNS):
    lines = [
        ",".join(columns),
        *(",".join(row[name] or "" for name in columns) for row in claims),
    ]
    return "\n".join(lines) + "\n"


def file_lines(name, year, text):
    return [
        {"file_name": name, "line_no": line_no, "file_year": year, "line_text": line}
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def write_landing_file(landing_dir, year, name, text):
    partition_dir = Path(landing_dir) / f"file_year={year}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text(text, encoding="utf-8")


def make_dataframe(spark, records, schema=schemas.RAW_CLAIMS):
    return create_local_dataframe(
        spark, [[row[name] for name in schema.names] for row in records], schema
    )


def write_parquet(path, records, schema=schemas.RAW_CLAIMS):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(data_dir, **tables):
    """Write the given records to a data folder. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(table_path(data_dir, name), tables.get(name, []), schema)
    return str(data_dir)


def list_data_files(location):
    """Return the Parquet file paths under a table location. Rewritten files get new names."""
    return {
        str(path) for path in Path(location.removeprefix("file:")).rglob("*.parquet")
    }


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def run_queries(spark, source, names, settings=None):
    """Run the named queries and return completed futures of Arrow tables, keyed by name.

    Queries run concurrently because that is faster on small data.
    """
    session = spark.newSession()
    queries = get_all_queries()
    for key, value in (settings or {}).items():
        session.conf.set(key, value)

    def run_query(name):
        return queries[name](session, source).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def selected_names(request):
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in test_items))


def run_statement(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


@cache
def expected(data_dir, name):
    return run_statement(data_dir, build_statement(name))


def pairwise_auroc(scores, labels):
    """Compute AUROC as the fraction of positive-negative pairs ranked correctly; ties count half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    pair_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


def _sort_key(row):
    non_numeric_key = [
        (v is None, str(v)) for v in row if not isinstance(v, float | int)
    ]
    return non_numeric_key, [
        float(f"{v:.9g}") for v in row if isinstance(v, float | int)
    ]


def _type_name(field):
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
    return a == b


def assert_same_table(actual_table, expected_table):
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    table_schemas = [
        [(field.name, _type_name(field)) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert table_schemas[0] == table_schemas[1], table_schemas
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    doubles_last = sorted(table_schemas[0], key=lambda column: column[1] == "double")
    sort_keys = [(name, "ascending") for name, _ in doubles_last]
    for actual_row, expected_row in zip(
        actual_table.sort_by(sort_keys).to_pylist(),
        expected_table.sort_by(sort_keys).to_pylist(),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), (actual_row, expected_row)
