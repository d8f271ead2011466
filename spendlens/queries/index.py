"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendlens.queries import (
    anomalies,
    costs,
    forecasts,
    monitoring,
    operations,
    reporting,
    security,
    streams,
)

_MODULES = (
    costs,
    anomalies,
    forecasts,
    monitoring,
    reporting,
    security,
    operations,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
