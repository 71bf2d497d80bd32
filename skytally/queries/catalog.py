"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import (
    airspace,
    dashboard,
    enrichment,
    ingestion,
    learning,
    live,
    movement,
    upkeep,
)


class Query(NamedTuple):
    """A public query function and its reference SQL (the module's ``<NAME>_SQL`` constant), if defined."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def parameters(self) -> dict[str, object]:
        """The parameters after ``(spark, data_dir)``, mapped to their default values."""
        _, _, *optional_params = inspect.signature(self.run).parameters.values()
        return {parameter.name: parameter.default for parameter in optional_params}


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        ingestion,
        upkeep,
        dashboard,
        enrichment,
        movement,
        airspace,
        live,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
