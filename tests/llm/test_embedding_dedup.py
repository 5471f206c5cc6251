"""Tests for NN-descent embedding deduplication, using brute force as the reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dishlake.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from dishlake.sources.literals import create_literal_df
from tests.llm.corpora import COLLIDING_COLUMNS, counted
from tests.llm.graphs import compute_component_ids

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    unit_vectors = np.zeros((len(rows), 32))
    blocking_keys = np.arange(-len(rows), 0)
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[i, : len(values)] = values / np.linalg.norm(values)
            blocking_keys[i] = 100 * label + len(values)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (
        blocking_keys[:, None] == blocking_keys
    )
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    results = zip(
        ids, adjacency.sum(axis=1).tolist(), compute_component_ids(ids, adjacency)
    )
    return Counter(
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in results
    )


def generate_cluster(
    rng: np.random.Generator, count: int, noise_std: float
) -> list[list[float]]:
    return (
        rng.standard_normal(32) + noise_std * rng.standard_normal((count, 32))
    ).tolist()


def test_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = generate_cluster(rng, 300, 0.09)
    chain = [
        [math.cos(step / 7), math.sin(step / 7)] + [0.0] * 30 for step in range(20)
    ]
    small_clusters = [
        vector
        for size in (2, 2, 3, 5, 9, 20, 33)
        for vector in generate_cluster(rng, size, 0.1)
    ]
    vectors = [
        *cluster,
        *[cluster[0]] * 50,
        *chain,
        *small_clusters,
        *generate_cluster(rng, 400, 5.0),
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    )
    rows += [(2000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(3000, cluster[0], 1), (3001, cluster[0], None), (3002, cluster[0], None)]
    rows += [
        (3003, [1.0, 0.0], 0),
        (3003, [1.0, -0.0], 0),
        (None, [2.0, 0.1], 0),
        (3003, [1.0], 0),
    ]
    rows += [(None, [0.0, 1e-30], 0), (None, None, None)]

    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, lit("mine"))
    )
    result = find_near_duplicate_vectors(df, NNDescentConfig(tile_size=100, min_gain=0))
    assert counted(result, *RESULT_COLUMNS) == brute_force_dedup(rows)
    assert set(counted(result, "audited_recall", "node")) == {(1.0, "mine")}


def test_descent_improves_recall_after_poor_initialization(spark, monkeypatch):
    monkeypatch.setattr("dishlake.llm.embedding_dedup._MAX_TREES", 1)
    rng = np.random.default_rng(1)
    vectors = [vector for _ in range(60) for vector in generate_cluster(rng, 20, 0.13)]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    expected_links = sum(row[1] for row in brute_force_dedup(rows))

    def measure_recall(passes: int) -> float:
        result = find_near_duplicate_vectors(
            df, NNDescentConfig(leaf_size=4, max_passes=passes)
        )
        found_links, audited_recall = result.agg(
            F.sum("n_links"), F.min("audited_recall")
        ).first()
        assert audited_recall == found_links / expected_links
        return audited_recall

    assert measure_recall(1) < 0.8
    assert measure_recall(3) > 0.97


def test_missed_cross_cluster_links_lower_recall_and_are_found_in_later_passes(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    angles = [0.0] * 40 + [0.1] * 40
    centroids = np.array(
        [[math.cos(angle), math.sin(angle)] + [0.0] * 30 for angle in angles]
    )
    vectors = (centroids + 1e-3 * rng.standard_normal(centroids.shape)).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]

    def split_clusters_twice(batches, seed, trees):
        for batch in batches:
            groups = [
                int(seed[1] < 2 and v[1] > 0.05) for v in batch["vector"].to_pylist()
            ]
            yield pa.record_batch(
                {"group": pa.array(groups, pa.int64()), "node": batch["node"]}
            )

    monkeypatch.setattr(
        "dishlake.llm.embedding_dedup.random_leaves", split_clusters_twice
    )
    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    single_pass_result = find_near_duplicate_vectors(df, NNDescentConfig(max_passes=1))
    assert set(counted(single_pass_result, "n_links", "audited_recall")) == {
        (39, 39 / 79)
    }
    assert counted(
        find_near_duplicate_vectors(df), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_reports_full_recall_when_no_vectors_are_valid(spark):
    result = find_near_duplicate_vectors(
        create_literal_df(spark, [(1, None, 0)], EMBEDDING_SCHEMA)
    )
    assert counted(result, *RESULT_COLUMNS, "audited_recall") == {
        (1, 0, 1, True, 1.0): 1
    }
