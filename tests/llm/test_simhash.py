"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from dishlake.llm.queries import simhash_groups
from dishlake.llm.simhash import drop_near_duplicates, find_spanning_edges
from dishlake.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    counted,
    documents,
    generate_text,
    read_sample_docs,
    words,
    write_documents,
)
from tests.llm.graphs import compute_component_ids


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_groups_match_brute_force(spark, small_export, tmp_path):
    long_text = generate_text("long", 30_000)
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        (5000, long_text),
        (5001, long_text.upper() + " more"),
    ]
    fingerprints = [fingerprint(text) for _, text in docs]
    component_ids = compute_component_ids(
        [i for i, _ in docs],
        within_hamming_distance(np.array(fingerprints, np.uint64), 4),
    )
    expected = Counter(
        (i, f"{fp:016x}", component_id)
        for (i, _), fp, component_id in zip(docs, fingerprints, component_ids)
    )
    assert counted(simhash_groups(spark, write_documents(tmp_path, docs))) == expected
    assert component_ids[-1] == 5000


@pytest.mark.parametrize(
    ("distance", "bands", "tile"), [(4, None, 512), (4, 8, 4), (2, 3, 8)]
)
def test_banding_and_tiling_preserve_connected_components(
    spark, no_broadcast, distance, bands, tile
):
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1, 0x5555555555555555, 0xAAAAAAAAAAAAAAAA}
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = np.array(sorted(fingerprints), np.uint64)
    nodes = fingerprints.view(np.int64).tolist()

    edges_df = find_spanning_edges(
        create_literal_df(spark, zip(nodes), "node bigint"), distance, bands, tile
    )
    actual = np.zeros((len(nodes), len(nodes)), bool)
    expected = within_hamming_distance(fingerprints, distance)
    for src, dst in set(edges_df.collect()):
        actual[nodes.index(src), nodes.index(dst)] = True
    assert compute_component_ids(nodes, actual | actual.T) == compute_component_ids(
        nodes, expected
    )


def test_keeps_exactly_one_row_per_group(spark, no_broadcast):
    text = generate_text("copied", 3000)
    duplicates = [(doc_id, text) for doc_id in range(20, 60)] + [
        (None, text),
        (10, text + " more"),
    ]
    same_id_docs = [
        (70, generate_text("tied", 3000)),
        (70, generate_text("tied", 3000) + " more"),
    ]
    docs_df = documents(spark, [*duplicates, *same_id_docs, *EDGE_CASE_DOCS])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert not counted(deduped_df) - counted(docs_df)
    expected_ids = Counter([10, 70, 9001, 9004, 9005, 9006, 9006, None, None, -5])
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected_ids
