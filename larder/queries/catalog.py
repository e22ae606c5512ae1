"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    audits,
    marts,
    monitors,
    predictions,
    reports,
    staging,
    tables,
    vault,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            staging,
            vault,
            marts,
            tables,
            audits,
            reports,
            monitors,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
