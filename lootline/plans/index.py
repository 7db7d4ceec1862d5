"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lootline.plans import (
    game,
    guilds,
    ingest,
    maintenance,
    models,
    players,
    report,
    sales,
    streaming,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            game,
            ingest,
            report,
            maintenance,
            players,
            sales,
            guilds,
            streaming,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def writes_tables(query: Query) -> bool:
    """Return whether the query accepts a warehouse for persisting its tables and progress."""
    return "warehouse" in inspect.signature(query).parameters
