"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import (
    entries,
    forecasts,
    form,
    leagues,
    models,
    ratings,
    records,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = (
        entries,
        records,
        ratings,
        form,
        forecasts,
        leagues,
        models,
        reports,
        streams,
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
