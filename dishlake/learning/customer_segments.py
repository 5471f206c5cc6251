"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from dishlake.defaults import AS_OF, SEED
from dishlake.parallel import run_parallel
from dishlake.plans.sales import get_orders_with_totals
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, open_tables

# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 40
TOLERANCE = 1e-5


def user_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster users with timestamped orders by recency, frequency and spend.

    Returns each user's ``recency_days``, ``order_count``, ``total_spent`` and ``cluster``. Order
    count and spend are log-transformed so that a few outliers do not dominate the clusters, and
    all three features are standardised.
    """
    tables = open_tables(spark, source)
    customers = (
        get_orders_with_totals(tables)
        .where(F.col("ordered_at").isNotNull())
        .groupBy("user_id")
        .agg(
            datediff(lit(str(as_of)), F.max("ordered_at").cast("date")).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            F.sum("total").alias("total_spent"),
        )
        .join(tables["users"].selectExpr("id AS user_id"), "user_id", "left_semi")
    )
    customers = materialize(customers, "customers")
    features = _standardised_features(customers)
    if not features:
        return customers.withColumn("cluster", lit(0))
    features_df = customers.withColumn("features", array_to_vector(array(*features)))

    def fit_model(seed_offset: int) -> KMeansModel:
        params = {
            "maxIter": MAX_ITERATIONS,
            "tol": TOLERANCE,
            "predictionCol": "cluster",
        }
        return KMeans(k=k, seed=seed + seed_offset, **params).fit(features_df)

    models = run_parallel(spark, fit_model, range(NUM_INITIALIZATIONS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*customers.columns, "cluster")


def _standardised_features(customers: DataFrame) -> list[Column]:
    """Return the z-scored feature columns, dropping any with zero variance."""
    spend = greatest("total_spent", lit(0))
    features = (F.col("recency_days"), log1p("order_count"), log1p(spend))
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    return [
        (col - mean) / std
        for col, (mean, std) in zip(features, stats, strict=True)
        if std
    ]
