"""Three interchangeable implementations of an anti join."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

AntiJoinMethod = Literal["anti", "except", "count"]


def exclude_matches(
    df: DataFrame, matches: DataFrame, method: AntiJoinMethod = "anti"
) -> DataFrame:
    """Return the rows of ``df`` whose unique ``id`` is not in the single column of ``matches``.

    ``anti`` uses an anti join, ``except`` uses a set difference of the ids, and ``count`` keeps the
    rows with zero matches. Each method deduplicates ``matches`` by id before the join, so hot keys
    cause no skew.
    """
    matched_ids = matches.toDF("id")
    match method:
        case "anti":
            return df.join(matched_ids.distinct(), "id", "left_anti")
        case "except":
            return df.join(
                df.select("id").subtract(matched_ids.distinct()), "id", "left_semi"
            )
        case "count":
            with_counts = df.join(matched_ids.groupBy("id").count(), "id", "left")
            return with_counts.where(zeroifnull("count") == 0).drop("count")
    raise ValueError(f"unknown method {method!r}")
