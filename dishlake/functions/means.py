"""Means that can be compared without rounding error.

Spark rounds decimal averages to a few places and computes integer averages in floating point.
Either can make a value equal to the overall mean compare as greater. A mean is therefore
represented as a struct of its exact ``total`` and ``size``, and divided only for display.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide


def mean_rating(rating_col: str = "rating") -> Column:
    """Aggregate ratings into an exact mean."""
    return exact_mean(F.sum(col(rating_col).cast("decimal(8,2)")), count(rating_col))


def mean_cost(cost_col: str = "cost") -> Column:
    """Aggregate integer amounts into an exact mean. Their sum may exceed 64 bits."""
    return exact_mean(F.sum(col(cost_col).cast("decimal(19,0)")), count(cost_col))


def exact_mean(total: Column, size: Column) -> Column:
    return struct(total.alias("total"), size.alias("size"))


def literal_mean(number: float | Decimal | Column) -> Column:
    """Wrap a single number as a mean. Floats are converted to decimal via their string form."""
    value = number if isinstance(number, Column) else lit(Decimal(str(number)))
    return exact_mean(value, lit(1))


def mean_exceeds(mean: Column, other: Column) -> Column:
    """Check whether ``mean`` is strictly greater than ``other``, using cross-multiplication."""
    left = mean["total"] * _decimal_count(other)
    right = other["total"] * _decimal_count(mean)
    return left.cast("decimal(38,6)") > right.cast("decimal(38,6)")


def mean_as_double(mean: Column) -> Column:
    """Convert a mean to a double. Returns null if its count is zero."""
    scaled_total = (mean["total"] * lit(Decimal(100))).cast("double")
    return try_divide(scaled_total, mean["size"] * 100)


def rating_sort_key(mean: Column) -> Column:
    """Return a mean rating to 21 decimal places, enough to order means over billions of items."""
    return mean["total"].cast("decimal(18,2)") / _decimal_count(mean)


def _decimal_count(mean: Column) -> Column:
    return mean["size"].cast("decimal(18,0)")
