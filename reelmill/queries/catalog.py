"""Discovery of query entry points by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.queries import (
    analytics,
    frames,
    ingestion,
    payloads,
    recovery,
    search,
    speech,
    streams,
    upkeep,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    payloads,
    ingestion,
    speech,
    frames,
    recovery,
    streams,
    upkeep,
    search,
    vectors,
    analytics,
)


def discover_queries() -> dict[str, Query]:
    """Map names to the query module functions whose first parameters are `spark` and `folder`."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
