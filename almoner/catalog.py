"""Registry of the library's queries and the reference SQL they are tested against."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

# Each of these packages has a ``queries`` module and an optional ``sql`` directory.
TOPICS = (
    "sources",
    "model",
    "plans",
    "streaming",
    "quality",
    "giving",
    "officers",
    "organizations",
    "identity",
    "learning",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic's ``(spark, data_dir)`` query functions by name, in definition order."""
    module = import_module(f"almoner.{topic}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def load_sql_statements() -> dict[str, str]:
    """Return a DuckDB statement over the source tables for each query that has a SQL file.

    Each file declares its dependencies in ``-- uses:`` lines, and these are included as CTEs.
    """
    sql_dirs = (files("almoner") / topic / "sql" for topic in TOPICS)
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            resolved for dep in direct_deps for resolved in (*resolve_deps(dep), dep)
        ]

    def build_statement(name: str) -> str:
        ctes = [
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys([*resolve_deps(name), name])
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {
        name: build_statement(name) for name in get_all_queries() if name in sql_by_name
    }
