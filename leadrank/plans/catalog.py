"""Catalog of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "intake",
    "features",
    "behavior",
    "modelling",
    "scores",
    "evaluation",
    "calibration",
    "calling",
    "streams",
)


def discover_queries(*topics: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``queries`` functions of the given or all topics, keyed by name."""
    modules = [
        import_module(f"leadrank.plans.{topic}.queries") for topic in topics or TOPICS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
