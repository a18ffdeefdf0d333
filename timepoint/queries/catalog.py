"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timepoint.queries import (
    delays,
    ingest,
    models,
    network,
    reports,
    service,
    streams,
    summaries,
    trends,
    vehicles,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        delays,
        summaries,
        reports,
        trends,
        service,
        vehicles,
        network,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
