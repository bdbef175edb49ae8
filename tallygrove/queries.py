"""Discover named queries and load their equivalent SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tallygrove import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return queries


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None``. The SQL reads from views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    path = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path and path.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
