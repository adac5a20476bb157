"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from probewatch.plans import (
    alerting,
    dashboard,
    detection,
    fleet,
    modelling,
    streams,
    tuning,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    detection,
    alerting,
    dashboard,
    fleet,
    tuning,
    modelling,
    upkeep,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Find the query modules' public functions that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
