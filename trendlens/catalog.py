"""Registry of the queries that run on a folder of Parquet tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from trendlens.analytics import queries as analytics
from trendlens.learning import queries as learning
from trendlens.plans import queries as plans

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = discover_queries(plans, analytics, learning)
