"""Catalog of named basketball queries and their SQL definitions."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGE = Path(__file__).parent
_SUBPACKAGES = ("plans", "streaming")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name.

    Each function takes a session and a data directory.
    """
    module_names = (
        module_info.name
        for subpkg in _SUBPACKAGES
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE / subpkg)], f"{__package__}.{subpkg}."
        )
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs in ``terms.sql`` to a DuckDB query."""
    ctes = (_PACKAGE / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference queries that the tests compare results against.

    ``NAME.sql`` is stored next to the code for query ``NAME`` and references input tables by name.
    """
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for subpkg in _SUBPACKAGES
        for path in sorted((_PACKAGE / subpkg).rglob("*.sql"))
    }
