"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.queries import (
    analyses,
    detection,
    hosts,
    ledger,
    logs,
    models,
    reports,
    storage,
    streams,
    troubleshooting,
    users,
)

_QUERY_MODULES = (
    logs,
    hosts,
    storage,
    analyses,
    reports,
    detection,
    ledger,
    troubleshooting,
    users,
    models,
    streams,
)


class Query(NamedTuple):
    run: Callable[..., DataFrame]
    sql: str | None

    def run_with(
        self, spark: SparkSession, data_dir: str, **settings: object
    ) -> DataFrame:
        """Run the query, passing only the settings that its signature accepts, such as `as_of` and `rules`."""
        accepted_params = inspect.signature(self.run).parameters
        return self.run(
            spark,
            data_dir,
            **{
                name: value
                for name, value in settings.items()
                if name in accepted_params
            },
        )


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, each with its `<NAME>_SQL` constant if defined."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
