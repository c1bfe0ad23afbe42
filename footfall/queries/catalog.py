"""Catalog of all queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.queries import (
    customers,
    loads,
    names,
    products,
    recommendations,
    requests,
    search,
    traffic,
)

Query = Callable[..., DataFrame]

_MODULES = (
    loads,
    requests,
    traffic,
    customers,
    search,
    products,
    recommendations,
    names,
)


def all_queries() -> list[Query]:
    """Return the public functions of the query modules, ordered by topic."""
    return [
        function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
