"""Look up queries and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for package in map(importlib.import_module, _list_query_packages())
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has a SQL file, keyed by query name.

    The SQL expects views named after the input tables. A ``{{name}}`` placeholder in a file is replaced with
    the named definition as a subquery.
    """
    sql_templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", sql_templates[name]
        )

    return {
        name: expand_includes(name)
        for name in discover_queries()
        if name in sql_templates
    }


def _list_query_packages() -> list[str]:
    package_paths = importlib.import_module(__package__).__path__
    return [
        f"{__package__}.{module.name}"
        for module in pkgutil.iter_modules(package_paths)
        if module.ispkg
    ]
