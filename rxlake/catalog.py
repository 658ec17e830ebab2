"""All named queries of the library, for the command line and for whoever schedules them."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rxlake.audits import queries as audits
from rxlake.claims import queries as claims
from rxlake.models import queries as models
from rxlake.plans import queries as plans
from rxlake.reports import queries as reports
from rxlake.streaming import queries as streaming

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """The public functions of the query modules. Each takes a session and a data folder."""
    return {
        name: function
        for module in (plans, claims, audits, reports, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_warehouse_queries() -> dict[str, Query]:
    """The queries that take any ``source``, and so also the stored layers of a warehouse."""
    return {
        name: query
        for name, query in get_all_queries().items()
        if "source" in inspect.signature(query).parameters
    }


def describe_query(query: Query) -> str:
    """What a query is for, in one line."""
    return query.__doc__.splitlines()[0]
