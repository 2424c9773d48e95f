"""Registry of all queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from dailylake.queries import (
    audits,
    estimates,
    files,
    ingest,
    reports,
    streams,
    tables,
    views,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, ingest, files, tables, views, audits, streams, estimates)
    for name, function in vars(module).items()
    if isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
