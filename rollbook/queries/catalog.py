"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries import (
    analysis,
    dashboard,
    growth,
    ingest,
    records,
    sales,
    streams,
    values,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            analysis,
            dashboard,
            growth,
            ingest,
            records,
            sales,
            streams,
            values,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
