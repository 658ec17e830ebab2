"""Independent reference implementations of the queries, written in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, one file per result. A statement reads
the tables of a data folder by name, and can reference another statement's result by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _list_sql_files()[name].read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(name))
    direct_deps = [ref for ref in table_refs if ref in _list_sql_files()]
    return list(
        dict.fromkeys(
            dep for ref in direct_deps for dep in [*_resolve_dependencies(ref), ref]
        )
    )


def has_statement(name: str) -> bool:
    return name in _list_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the named result, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)}\n)"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
