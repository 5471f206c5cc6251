"""Order demand forecasting by day and daypart, for courier capacity planning.

The forecast is a weekly level multiplied by a weekly seasonal profile. The level is the average of
the last four weeks, extrapolated with a damped trend estimated against the preceding four weeks.
The profile is the share of historical orders for each weekday and daypart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    when,
    zeroifnull,
)

from dishlake.defaults import FORECAST_START
from dishlake.functions import calendar
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, open_tables

LEVEL_DAYS = 28
TREND_DAMPING = 0.5


def order_demand_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return ``forecast_orders`` and ``actual_orders`` per daypart for ``days`` days from ``start``.

    The forecast uses only orders placed before ``start``.
    """
    start_date = lit(str(start)).cast("date")
    orders = open_tables(spark, source)["delivery_orders"]
    order_counts = (
        orders.where(col("ordered_at") < calendar.days_before(start, -days))
        .groupBy(
            datediff(col("ordered_at").cast("date"), start_date).alias("day"),
            calendar.daypart("ordered_at").alias("daypart"),
        )
        .count()
    )
    # The aggregate has at most four rows per calendar day, regardless of order volume.
    order_counts = materialize(order_counts, "demand")
    weekday = pmod("day", lit(7)).alias("weekday")
    history = order_counts.where(col("day") < 0).select("*", weekday)
    history_days, recent_count, prior_count = history.agg(
        coalesce(-F.min("day"), lit(1)),
        _count_orders_between(-LEVEL_DAYS, -1),
        _count_orders_between(-2 * LEVEL_DAYS, -LEVEL_DAYS - 1),
    ).first()
    level = recent_count / min(history_days, LEVEL_DAYS)
    trend = (
        (recent_count - prior_count) / LEVEL_DAYS**2
        if history_days >= 2 * LEVEL_DAYS
        else 0.0
    )
    weekly_level = 7 * (
        level + TREND_DAMPING * trend * (col("day") + (LEVEL_DAYS + 1) / 2)
    )

    # The history may include a partial week, so normalise by how often each weekday occurs.
    avg_orders = F.sum("count") / floor((col("weekday") + history_days) / 7)
    profile = history.groupBy("weekday", "daypart").agg(
        avg_orders.cast("decimal(24,9)").alias("usual")
    )
    share = col("usual").cast("double") / profile.agg(F.sum("usual")).scalar()

    dayparts = explode(lit(list(calendar.DAYPARTS))).alias("daypart")
    return (
        spark.range(days, numPartitions=1)
        .select(col("id").cast("int").alias("day"), dayparts)
        .select("*", weekday)
        .join(order_counts, ["day", "daypart"], "left")
        .join(profile, ["weekday", "daypart"], "left")
        .select(
            date_add(start_date, "day").alias("order_day"),
            "daypart",
            zeroifnull("count").alias("actual_orders"),
            greatest(weekly_level * share, lit(0.0)).alias("forecast_orders"),
        )
    )


def _count_orders_between(first_day: int, last_day: int) -> Column:
    return zeroifnull(
        F.sum(when(col("day").between(first_day, last_day), col("count")))
    )
