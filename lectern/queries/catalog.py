"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lectern.queries import (
    collection,
    evaluation,
    experiments,
    models,
    preparation,
    profiling,
    streams,
    text,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        collection,
        preparation,
        profiling,
        text,
        models,
        experiments,
        evaluation,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
