"""Reports on menu prices and ratings.

Global means cover all dishes, including those of unknown suppliers, and are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, desc

from dishlake.functions import means
from dishlake.plans.entities import join_metrics
from dishlake.plans.items import union_items, dish_links
from dishlake.sources.tables import Source, Tables, open_tables


def supplier_price_bands(
    spark: SparkSession, source: Source, low: int = 500, high: int = 1000
) -> DataFrame:
    """Count each supplier's items priced below ``low``, from ``low`` to ``high``, and above."""
    t = open_tables(spark, source)
    cost = col("cost")
    bands = {
        "low_price": cost < low,
        "medium_price": cost.between(low, high),
        "high_price": cost > high,
    }
    band_counts = (
        union_items(t, "supplier_id", "cost")
        .groupBy("supplier_id")
        .agg(*(count_if(in_band).alias(band) for band, in_band in bands.items()))
    )
    return (
        join_metrics(t, "suppliers", band_counts, "left")
        .select("id", "name", *bands)
        .fillna(0)
    )


def supplier_price_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers that have dishes, sorted by dish price range (max minus min) descending."""
    t = open_tables(spark, source)
    price_ranges = (
        t["dishes"]
        .groupBy("supplier_id")
        .agg(
            (F.max("cost") - F.min("cost")).alias("price_difference"),
            F.max("cost").alias("max_price"),
            F.min("cost").alias("min_price"),
        )
    )
    return join_metrics(t, "suppliers", price_ranges).orderBy(
        desc("price_difference"), "id"
    )


def widely_offered_dishes(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Return dish names offered by more than ``more_than`` suppliers, with their mean cost."""
    dishes = open_tables(spark, source)["dishes"]
    dish_stats = dishes.groupBy("name").agg(
        countDistinct("supplier_id").alias("supplier_count"),
        means.mean_as_double(means.mean_cost()).alias("avg_cost"),
    )
    return dish_stats.where(col("supplier_count") > more_than)


def premium_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers with no dish at or below the mean cost, including those with no dishes."""
    t = open_tables(spark, source)
    return join_metrics(
        t, "suppliers", _flag_premium_suppliers(t).where(~col("premium")), "left_anti"
    )


def premium_suppliers_intent(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers that have at least one dish and whose dishes all exceed the mean cost."""
    t = open_tables(spark, source)
    return join_metrics(
        t, "suppliers", _flag_premium_suppliers(t).where("premium"), "left_semi"
    )


def large_expensive_categories(
    spark: SparkSession, source: Source, dishes: int = 10
) -> DataFrame:
    """Return categories with more than ``dishes`` dishes and a mean cost above the global mean.

    A dish that is linked twice counts once in ``dish_count`` and twice in the category's mean.
    """
    t = open_tables(spark, source)
    weighted_cost = col("cost").cast("decimal(19,0)") * col("links")
    mean = col("mean")
    return (
        dish_links(t)
        .groupBy("dish_id", "cost", "category_id", "name")
        .agg(count("*").alias("links"))
        .groupBy(col("category_id").alias("id"), "name")
        .agg(
            count("*").alias("dish_count"),
            means.exact_mean(F.sum(weighted_cost), F.sum("links")).alias("mean"),
        )
        .where(
            (col("dish_count") > dishes)
            & means.mean_exceeds(mean, _get_global_mean_cost(t))
        )
        .select(
            "id",
            "name",
            "dish_count",
            means.mean_as_double(mean).alias("avg_category_cost"),
        )
    )


def suppliers_above_avg_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers whose mean dish rating exceeds the global mean dish rating."""
    t = open_tables(spark, source)
    mean = col("mean")
    global_mean = t["dishes"].agg(means.mean_rating()).scalar()
    above_avg_df = (
        _get_mean_dish_ratings(t)
        .where(means.mean_exceeds(mean, global_mean))
        .select("supplier_id", means.mean_as_double(mean).alias("supplier_avg_rating"))
    )
    return join_metrics(t, "suppliers", above_avg_df)


def highly_rated_suppliers(
    spark: SparkSession, source: Source, rating: float = 4.5, dishes: int = 5
) -> DataFrame:
    """Return suppliers with more than ``dishes`` dishes and a mean dish rating above ``rating``."""
    t = open_tables(spark, source)
    mean = col("mean")
    highly_rated_df = (
        _get_mean_dish_ratings(t)
        .where(
            (mean["size"] > dishes)
            & means.mean_exceeds(mean, means.literal_mean(rating))
        )
        .withColumns(
            {"avg_dish_rating": means.mean_as_double(mean), "dish_count": mean["size"]}
        )
    )
    return join_metrics(t, "suppliers", highly_rated_df.drop("mean"))


def _get_mean_dish_ratings(t: Tables) -> DataFrame:
    return t["dishes"].groupBy("supplier_id").agg(means.mean_rating().alias("mean"))


def _get_global_mean_cost(t: Tables) -> Column:
    return t["dishes"].agg(means.mean_cost()).scalar()


def _flag_premium_suppliers(t: Tables) -> DataFrame:
    """For each supplier with dishes, flag whether its minimum dish cost exceeds the global mean."""
    min_costs = t["dishes"].groupBy("supplier_id").agg(F.min("cost").alias("cost"))
    is_premium = means.mean_exceeds(
        means.literal_mean(col("cost")), _get_global_mean_cost(t)
    )
    return min_costs.select("supplier_id", is_premium.alias("premium"))
