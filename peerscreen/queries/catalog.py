"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerscreen.queries import (
    hindsight,
    industries,
    listings,
    models,
    payloads,
    runs,
    screens,
    snapshots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    runs,
    listings,
    snapshots,
    payloads,
    industries,
    screens,
    hindsight,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
