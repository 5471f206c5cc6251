"""Gap-based sessionization of events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit


def sessionize(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's sessions (``first_at``, ``last_at``, ``events``) at most ``gap`` apart.

    A single event is a session of its own. Merging incrementally gives the same result as merging
    in one pass, so late-arriving events can be added to earlier results.

    Sessions that start in the same time bucket of length ``gap`` always merge, so they are
    pre-aggregated map-side. Each key's window partition then holds at most one row per bucket,
    regardless of how many events the key has.
    """
    bucket_micros = max(gap // timedelta(microseconds=1), 1)
    # DIV truncates towards zero, so buckets are counted from an origin earlier than any event.
    elapsed = "(first_at - TIMESTAMP_NTZ '0001-01-01')"
    bucketed_df = _aggregate_sessions(
        sessions, key, expr(f"{elapsed} DIV INTERVAL {bucket_micros} MICROSECOND")
    )

    window = Window.partitionBy(key).orderBy("first_at")
    session_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    flagged_df = bucketed_df.withColumn("starts_run", col("first_at") > session_cutoff)
    numbered_df = flagged_df.withColumn("run", count_if("starts_run").over(window))
    return _aggregate_sessions(numbered_df, key, col("run"))


def _aggregate_sessions(sessions: DataFrame, key: str, group_col: Column) -> DataFrame:
    return (
        sessions.groupBy(key, group_col.alias("group"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("group")
    )
