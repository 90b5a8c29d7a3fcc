"""Registry of queries that can be run by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from playmart.analytics import queries as analytics
from playmart.incremental import queries as incremental
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.plans import steps
from playmart.quality import queries as quality
from playmart.sources import queries as sources
from playmart.streaming import queries as streaming
from playmart.upkeep import queries as upkeep

Query = Callable[..., DataFrame]


def _get_public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (
        plans,
        steps,
        sources,
        incremental,
        upkeep,
        quality,
        analytics,
        streaming,
        models,
    )
    for name, query in _get_public_functions(module).items()
}
