"""Registry of queries by name. A query takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattshed.analytics import queries as analytics
from wattshed.models import queries as models
from wattshed.operators import queries as layers
from wattshed.plans import ingest_queries, merge_queries, refresh_queries
from wattshed.quality import queries as quality
from wattshed.semantic import queries as semantic
from wattshed.sources import queries as sources
from wattshed.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sources,
    layers,
    merge_queries,
    ingest_queries,
    refresh_queries,
    streams,
    semantic,
    quality,
    analytics,
    models,
)

# Register every public function defined in a query module.
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
