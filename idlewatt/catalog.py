"""Discovery of named queries: public functions that take a SparkSession and a dataset directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.feed.queries",
    "plans.ingest.queries",
    "plans.model.queries",
    "plans.serving.queries",
    "plans.reports.queries",
    "plans.sketches.queries",
    "plans.learning.queries",
    "streaming.queries",
    "plans.feed.steps",
    "plans.ingest.steps",
    "plans.model.steps",
    "plans.serving.steps",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries and steps, in pipeline order from feed to report."""
    modules = (importlib.import_module(f"idlewatt.{name}") for name in _QUERY_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
