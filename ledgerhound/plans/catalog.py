"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerhound.plans import (
    accounts,
    evaluation,
    exploration,
    features,
    loading,
    profiling,
    sampling,
    scoring,
    streams,
    training,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    loading,
    profiling,
    exploration,
    accounts,
    features,
    sampling,
    evaluation,
    scoring,
    streams,
    training,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def specification(query: Query) -> str | None:
    """Return the query's reference SQL statement, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
