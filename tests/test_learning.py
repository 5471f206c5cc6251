"""Tests that the models beat simple baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from dishlake.functions.calendar import DAYPARTS
from dishlake.learning.customer_segments import user_clusters
from dishlake.learning.demand import order_demand_forecast
from dishlake.learning.item_categories import item_category_prediction
from dishlake.learning.payment_risk import payment_failure_scores
from dishlake.learning.recommendations import POPULARITY_WEIGHT, dish_recommendations
from dishlake.sources.tables import Tables, open_tables
from dishlake.sql_equivalents import load_sql
from tests.support import connect_duckdb, make_tables, read_rows, values


@pytest.fixture(params=["export", "large_export"])
def sizeable_export(request):
    return request.getfixturevalue(request.param)


def count_user_dish_orders(export, cutoff_operator):
    """Return each known user's order count per dish, and a dish-to-supplier mapping."""
    sql = f"""
        SELECT user_id, item_id, supplier_id, count(DISTINCT order_id) FROM ({load_sql("sales")})
        WHERE is_dish AND ordered_at {cutoff_operator} '2024-10-01' AND user_id IN (SELECT id FROM users)
        GROUP BY ALL
    """
    order_counts = defaultdict(dict)
    supplier_by_dish = {}
    for user, dish, supplier_by_dish[dish], count in (
        connect_duckdb(export).sql(sql).fetchall()
    ):
        order_counts[user][dish] = count
    return order_counts, supplier_by_dish


def test_recommendations_beat_popularity_baseline(spark, sizeable_export):
    (train, _), (holdout, _) = count_user_dish_orders(
        sizeable_export, "<"
    ), count_user_dish_orders(sizeable_export, ">=")
    buyer_counts = Counter(dish for dishes in train.values() for dish in dishes)
    popular = sorted(buyer_counts, key=lambda dish: (-buyer_counts[dish], dish))
    recommended = defaultdict(set)
    for row in dish_recommendations(spark, sizeable_export).collect():
        recommended[row.user_id].add(row.dish_id)

    def recommend_popular(user):
        return [
            dish for dish in popular[: len(train[user]) + 10] if dish not in train[user]
        ][:10]

    def count_hits(recommend):
        return sum(
            not holdout[user].keys().isdisjoint(recommend(user)) for user in train
        )

    assert all(recommended[user].isdisjoint(train[user]) for user in train)
    assert count_hits(recommended.get) >= 1.5 * count_hits(recommend_popular)


def test_recommendations_are_top_scoring_unseen_dishes(
    spark, odd_export, no_broadcast, monkeypatch
):
    monkeypatch.setattr("dishlake.learning.recommendations.POSITIONS_PER_CHUNK", 7)
    train, supplier_by_dish = count_user_dish_orders(odd_export, "<")
    buyer_counts = Counter(dish for dishes in train.values() for dish in dishes)
    supplier_buyer_counts = Counter(
        supplier_by_dish[dish] for dish in buyer_counts.elements()
    )
    expected = []
    for user, ordered_dishes in sorted(train.items()):
        supplier_orders = Counter(
            supplier_by_dish[dish] for dish in Counter(ordered_dishes).elements()
        )
        scores = {
            dish: supplier_orders[supplier_by_dish[dish]]
            / supplier_buyer_counts[supplier_by_dish[dish]]
            * count
            + POPULARITY_WEIGHT * (count / buyer_counts.total())
            for dish, count in buyer_counts.items()
            if dish not in ordered_dishes
        }
        top_dishes = sorted(scores, key=lambda dish: (-scores[dish], dish))[:10]
        expected += [
            (user, rank, dish, pytest.approx(scores[dish]))
            for rank, dish in enumerate(top_dishes, 1)
        ]
    assert values(dish_recommendations(spark, odd_export)) == expected


def test_payment_failure_scores_meet_auc_threshold(spark, sizeable_export):
    scores = payment_failure_scores(spark, sizeable_export).toPandas()
    assert scores.failure_probability.between(0, 1).all()
    positives = scores.failed.sum()
    negatives = (~scores.failed).sum()
    u_statistic = (
        scores.failure_probability.rank()[scores.failed].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.68


def test_payment_failure_scores_have_no_label_leakage(spark, odd_export):
    tables = open_tables(spark, odd_export)
    status = expr("IF(paid_at >= TIMESTAMP_NTZ '2024-10-01', 'failed', status)")
    relabelled = tables.replacing(
        payments=tables["payments"].withColumn("status", status)
    )
    scores = values(payment_failure_scores(spark, tables).drop("failed"))
    assert scores == values(payment_failure_scores(spark, relabelled).drop("failed"))
    assert all(0 < score < 1 for _, score in scores)


def test_category_prediction_meets_held_out_accuracy_threshold(spark, sizeable_export):
    ground_truth = {
        (item_type, row["id"]): {link["category_id"] for link in row["categories"]}
        for item_type, table in (("dish", "dishes"), ("commodity", "commodities"))
        for row in read_rows(sizeable_export, table)
    }
    predictions = values(item_category_prediction(spark, sizeable_export))
    assert [row[:3] for row in predictions] == [
        (*item, "unlabelled" if not labels else "train" if item[1] % 5 else "held_out")
        for item, labels in sorted(ground_truth.items())
    ]
    is_correct = [
        row[3] in ground_truth[row[:2]] for row in predictions if row[2] == "held_out"
    ]
    print("accuracy", np.mean(is_correct), len(is_correct))
    assert np.mean(is_correct) >= 0.75


def test_category_prediction_uses_rare_tokens_in_large_vocabulary(spark):
    group_expr = "id DIV 5"
    token_exprs = ", ".join(
        f"concat('{letter}', {group_expr})" for letter in "abcdefghij"
    )
    items_df = spark.range(40_000)
    tables = Tables.of(
        spark,
        dishes=items_df.selectExpr(
            "id", f"concat_ws(' ', {token_exprs}) AS name", "'' AS ingredients"
        ),
        categories_to_targets=items_df.selectExpr(
            "id AS dish_id",
            "BIGINT(NULL) AS commodity_id",
            f"{group_expr} % 20 AS category_id",
        ),
    )
    predictions_df = item_category_prediction(spark, tables)
    assert predictions_df.where("category_id = item_id DIV 5 % 20").count() == 40_000


def test_held_out_labels_are_excluded_from_training(spark):
    def predict_categories(*links):
        rows = [{"dish_id": dish, "category_id": category} for dish, category in links]
        tables = make_tables(
            spark, dishes=[{"id": 1}, {"id": 2}, {"id": 5}], categories_to_targets=rows
        )
        return values(item_category_prediction(spark, tables), "category_id")

    assert predict_categories((5, 8)) == [None] * 3
    assert predict_categories((5, 8), (1, 2**60 + 1)) == [2**60 + 1] * 3


def test_user_clusters_have_low_within_cluster_variance(spark, sizeable_export):
    clusters_df = user_clusters(spark, sizeable_export)
    rfm_sql = f"""
        SELECT user_id, DATE '2024-12-31' - max(ordered_at)::DATE, count(*), sum(total)
        FROM ({load_sql("order_facts")})
        WHERE ordered_at NOTNULL AND user_id IN (SELECT id FROM users) GROUP BY 1 ORDER BY 1
    """
    rows = values(clusters_df)
    assert [row[:4] for row in rows] == connect_duckdb(sizeable_export).sql(
        rfm_sql
    ).fetchall()

    _, recency, orders, spend, cluster = np.array(rows).T
    features = np.stack([recency, np.log1p(orders), np.log1p(spend)], axis=1)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster) == set(range(5))
    centroids = np.stack(
        [features[cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == cluster) >= 0.98
    assert ((features - centroids[cluster]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_near_identical_users_populate_all_clusters(spark):
    tables = make_tables(
        spark,
        users=[{}] * 201,
        dishes=[{"cost": 5000 + n} for n in range(200)],
        delivery_orders=[
            {"user_id": n + 1, "ordered_at": "2024-12-01"} for n in range(201)
        ],
        orders_composition=[{"order_id": n + 1, "dish_id": n + 1} for n in range(200)],
    )
    assert set(values(user_clusters(spark, tables), "cluster")) == set(range(5))


@pytest.mark.parametrize("users", [1, 3])
def test_identical_users_share_a_cluster(spark, users):
    orders = [{"user_id": n + 1, "ordered_at": "2025-01-02"} for n in range(users)]
    tables = make_tables(spark, users=[{}] * users, delivery_orders=orders)
    assert values(user_clusters(spark, tables)) == [
        (n + 1, -2, 1, 0, 0) for n in range(users)
    ]


def test_forecast_beats_daypart_mean_baseline(spark, sizeable_export):
    timestamps = [
        row["ordered_at"] for row in read_rows(sizeable_export, "delivery_orders")
    ]
    counts = Counter((ts.date(), DAYPARTS[ts.hour // 6]) for ts in timestamps if ts)
    forecast_start = date(2024, 12, 1)
    history_counts = Counter(
        daypart for day, daypart in counts.elements() if day < forecast_start
    )
    history_days = (forecast_start - min(counts)[0]).days
    rows = values(order_demand_forecast(spark, sizeable_export))
    assert len(rows) == 112
    assert all(actual == counts[day, daypart] for day, daypart, actual, _ in rows)
    baseline_error = sum(
        abs(actual - history_counts[daypart] / history_days)
        for _, daypart, actual, _ in rows
    )
    print(
        "forecast",
        sum(abs(actual - forecast) for *_, actual, forecast in rows) / baseline_error,
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= 0.8 * baseline_error
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_orders(spark):
    fridays = [datetime(2024, 11, 29, 19) - timedelta(weeks=n) for n in range(20)] * 3
    timestamps = [*fridays, *[datetime(2024, 12, 2, 7)] * 50, None]
    tables = make_tables(
        spark, delivery_orders=[{"ordered_at": ts} for ts in timestamps]
    )
    nonzero_df = order_demand_forecast(spark, tables).where("forecast_orders > 0")
    expected = [
        (date(2024, 12, day), "evening", 0, pytest.approx(3)) for day in (6, 13, 20, 27)
    ]
    assert values(nonzero_df) == expected
