"""Calendar expressions for ``timestamp_ntz`` columns, independent of the session time zone.

Period filters are range predicates on the raw column, so predicate pushdown can skip Parquet row
groups; a filter such as ``year(time) = 2024`` would require a full scan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    elt,
    floor,
    hour,
    lit,
    minute,
    second,
    trunc,
    zeroifnull,
)

# Six-hour buckets, starting at midnight.
DAYPARTS = ("night", "morning", "afternoon", "evening")


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def months_before(day: date | str, months: int) -> Column:
    """Return midnight ``months`` calendar months before ``day``, clamped to the month's last day."""
    return add_months(lit(str(day)).cast("date"), -months).cast("timestamp_ntz")


def days_before(day: date | str, days: int) -> Column:
    return date_sub(lit(str(day)).cast("date"), days).cast("timestamp_ntz")


def in_range(ts_col: str, start: Column, end: Column) -> Column:
    """Check whether the timestamp is in the half-open interval ``[start, end)``."""
    return (col(ts_col) >= start) & (col(ts_col) < end)


def in_year(ts_col: str, year: int) -> Column:
    return in_range(
        ts_col,
        timestamp_literal(date(year, 1, 1)),
        timestamp_literal(date(year + 1, 1, 1)),
    )


def in_month(ts_col: str, year: int, month: int) -> Column:
    first_day = date(year, month, 1)
    return in_range(ts_col, timestamp_literal(first_day), months_before(first_day, -1))


def first_of_month(ts_col: str) -> Column:
    return trunc(col(ts_col).cast("date"), "month")


def month_start(ts_col: str) -> Column:
    """Truncate a timestamp to the month. Avoids ``date_trunc``, which uses the session time zone."""
    return first_of_month(ts_col).cast("timestamp_ntz")


def daypart(ts_col: str) -> Column:
    """Return the timestamp's daypart. A null timestamp maps to night."""
    bucket = zeroifnull(floor(hour(ts_col) / 6)).cast("int")
    return elt(bucket + 1, *map(lit, DAYPARTS))


def second_of_day(ts_col: str) -> Column:
    return hour(ts_col) * 3600 + minute(ts_col) * 60 + second(ts_col)
