"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cratewise.plans import (
    audit,
    imports,
    logistics,
    predictions,
    quality,
    questions,
    sales,
    sampling,
    search,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    imports,
    quality,
    sales,
    logistics,
    questions,
    audit,
    search,
    sampling,
    predictions,
    streams,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
