"""Discover the named queries and their SQL definitions.

Each subject area has a `queries` module whose public functions take a SparkSession and a directory
of source tables. Its `sql` directory holds equivalent DuckDB queries, written independently of
the Spark code, which serve as documentation and as reference implementations for the tests.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "staging",
    "core",
    "marts",
    "runs",
    "streaming",
    "monitoring",
    "quality",
    "history",
    "sales",
    "customers",
    "models",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"tiffin.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _read_sql_files() -> dict[str, str]:
    sql_dirs = [resources.files(f"tiffin.{area}") / "sql" for area in AREAS]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def expand_sql(statement: str) -> str:
    """Resolve file references to produce a self-contained SQL statement.

    Files listed on a `-- uses:` line become CTEs. A `{name}` placeholder inlines the file instead,
    so its table references resolve in the scope where it appears.
    """
    ctes: dict[str, str] = {}

    def resolve(sql: str) -> str:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                ctes[name] = resolve(_read_sql_files()[name])
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_sql(_read_sql_files()[match[1]]), sql
        )

    body = resolve(statement)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL over source table views for each query that has an exact result.

    Surrogate key values are arbitrary, so the dimension definitions omit the `id` column.
    """
    files = _read_sql_files()
    return {name: expand_sql(files[name]) for name in named_queries() if name in files}
