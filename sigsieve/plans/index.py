"""Registry of built-in reports by name, collected from the report modules' public functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sigsieve.plans import (
    diagnostics,
    fitting,
    metrics,
    preparation,
    profiling,
    relevance,
    sampling,
    saved_models,
    storage,
)

_MODULES = (
    storage,
    profiling,
    sampling,
    preparation,
    fitting,
    saved_models,
    metrics,
    diagnostics,
    relevance,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in _MODULES
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and inspect.getmodule(report) is module
    and name[0] != "_"
}
