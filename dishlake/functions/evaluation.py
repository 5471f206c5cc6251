"""Helpers that stop Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap a selected column so downstream filters read it instead of inlining its expression."""
    return explode(array(value))
