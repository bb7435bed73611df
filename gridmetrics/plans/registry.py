"""Plan discovery and reference SQL lookup by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.plans import (
    demand,
    energy,
    feed_health,
    history,
    ingest,
    learning,
    network,
    power_quality,
    samples,
    streams,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    history,
    samples,
    windows,
    streams,
    energy,
    demand,
    power_quality,
    feed_health,
    network,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the SQL query that defines a plan's expected result, or None if it has none."""
    return getattr(sys.modules[plan.__module__], f"{plan.__name__.upper()}_SQL", None)
