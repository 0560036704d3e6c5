"""Helpers that avoid rebuilding and re-evaluating column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize an expression builder, since building each expression takes many JVM calls.

    Expressions are bound to their JVM, so they are rebuilt for each new SparkContext.
    """

    @lru_cache
    def cached_build(
        _: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references
    it, where it is evaluated again. Spark never inlines a generator's output.
    """
    return explode(array(expr))
