"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgertide.queries import (
    compliance,
    dashboard,
    estimates,
    ingestion,
    learning,
    live,
    maintenance,
    networks,
    trails,
    wallets,
)

_QUERY_MODULES = (
    ingestion,
    maintenance,
    dashboard,
    wallets,
    trails,
    compliance,
    networks,
    estimates,
    learning,
    live,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
