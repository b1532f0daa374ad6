"""Discover the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hopweave import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in :mod:`hopweave.queries`, keyed by name."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    queries_by_name = {}
    for module_name in sorted(module_names - {"catalog", "inputs", "sql"}):
        module = importlib.import_module(f"{queries.__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name
