"""Estimate the probability that an online payment fails.

The model has a failure rate for each hour of the day and a risk factor for each card: the ratio of
its observed failures to those expected at the hours it was used. Both are smoothed towards the
average when data is sparse, so an unseen card gets the hourly rate. Training needs only aggregates
of the payments, and the card factors stay in a DataFrame, so they scale to any number of cards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit

from dishlake.defaults import TRAINING_END
from dishlake.functions.calendar import timestamp_literal
from dishlake.operators.joins import skew_join
from dishlake.sources.tables import Source, open_tables

# Prior strengths as pseudo-counts: payments for an hour, expected failures for a card.
HOUR_PRIOR = 50.0
CARD_PRIOR = 1.0


def payment_failure_scores(
    spark: SparkSession, source: Source, split_at: date = TRAINING_END
) -> DataFrame:
    """Train on the online payments before ``split_at`` and score the remaining ones."""
    online_payments = (
        open_tables(spark, source)["payments"]
        .where(col("payment_method") == "online")
        .selectExpr(
            "id AS payment_id", "card_id", "paid_at", "status = 'failed' AS failed"
        )
    )
    train_df = online_payments.where(col("paid_at") < timestamp_literal(split_at))
    hourly_rate = _hourly_failure_rate(train_df)
    # Sum decimals rather than doubles so the result does not depend on row order.
    expected_failures = F.sum(hourly_rate.cast("decimal(8,7)"))
    risk = (count_if("failed") + CARD_PRIOR) / (expected_failures + CARD_PRIOR)
    card_risks = train_df.groupBy("card_id").agg(risk.alias("risk"))

    test_df = online_payments.where(col("paid_at") >= timestamp_literal(split_at))
    # A risk of 2 is modelled as two average-risk attempts, which keeps the score between 0 and 1.
    probability = 1 - F.pow(1 - hourly_rate, coalesce("risk", lit(1.0)))
    scored = skew_join(test_df, card_risks, "card_id", "left", spread_by="payment_id")
    return scored.select(
        "payment_id", "failed", probability.alias("failure_probability")
    )


def _hourly_failure_rate(train_df: DataFrame) -> Column:
    """Return the smoothed failure rate for the hour of ``paid_at``, from a literal of 24 rates."""
    by_hour = (
        train_df.groupBy(F.hour("paid_at"))
        .agg(count_if("failed"), count("*"))
        .collect()
    )
    overall_rate = (sum(row[1] for row in by_hour) + 1) / (
        sum(row[2] for row in by_hour) + 2
    )
    rates = [overall_rate] * 24
    for hour, num_failures, num_payments in by_hour:
        rates[hour] = (num_failures + HOUR_PRIOR * overall_rate) / (
            num_payments + HOUR_PRIOR
        )
    return get(lit(rates), F.hour("paid_at"))
