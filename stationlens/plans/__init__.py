"""Named queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries that write data also take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
With ``strict``, they fail on input that they would otherwise quarantine. To set any other parameter, call the job or
the operator directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlens.plans import (
    cities,
    clear_sky,
    climate,
    incremental,
    models,
    quality,
    seasons,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            clear_sky,
            seasons,
            cities,
            climate,
            quality,
            incremental,
            models,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
