"""Tests for word-level and byte-level passage deduplication against brute-force references."""

import math
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishlake.llm.arrays import flatten_bytes
from dishlake.llm.minimisers import (
    ByteSequences,
    find_minimiser_runs,
    find_window_starts,
)
from dishlake.llm.queries import earlier_matches, repeated_passages
from dishlake.llm.substring_dedup import remove_repeated_passages
from dishlake.llm.suffix_array import suffix_arrays
from dishlake.llm.suffix_dedup import remove_earlier_matches
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    counted,
    documents,
    generate_text,
    read_sample_docs,
    sha256,
    words,
    write_documents,
)


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def compute_duplicate_mask(sequence, width, is_duplicate) -> list[bool]:
    mask = [False] * len(sequence)
    for start, window in enumerate(sliding_windows(sequence, width)):
        if is_duplicate(window):
            mask[start : start + width] = [True] * width
    return mask


def reference_word_dedup(docs, width):
    """Yield each document's id, word count, removed word count and remaining text."""
    tokenised = [(doc_id, tuple(words(text))) for doc_id, text in docs]
    window_counts = Counter(
        window for _, tokens in tokenised for window in sliding_windows(tokens, width)
    )
    for doc_id, tokens in tokenised:
        mask = compute_duplicate_mask(
            tokens, width, lambda window: window_counts[window] > 1
        )
        yield doc_id, len(tokens), sum(mask), " ".join(
            w for w, removed in zip(tokens, mask) if not removed
        )


def reference_byte_dedup(docs, width):
    """Yield each document's id, byte count, removed byte and span counts, and remaining bytes."""
    ranked_docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in docs
    ]
    min_rank = {}
    for _, rank, data in ranked_docs:
        for window in sliding_windows(data, width):
            min_rank[window] = min(min_rank.get(window, rank), rank)
    for doc_id, rank, data in ranked_docs:
        mask = compute_duplicate_mask(
            data, width, lambda window, rank=rank: min_rank[window] < rank
        )
        kept_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        yield doc_id, len(data), sum(mask), sum(
            removed for removed, _ in groupby(mask)
        ), kept_bytes


def generate_overlapping_docs():
    """Generate documents with heavily overlapping repeats.

    A tiny vocabulary produces many kinds of overlap, and about a third of the documents
    share one passage.
    """
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "é", "cd"], k=size % 41)) for size in range(60)
    ]
    shared = [
        f"{generate_text(n, 12)} {generate_text('shared', 9)}\n{generate_text(-n, 12)}"
        for n in range(1, 40)
    ]
    return [*enumerate([*texts, *shared, "x " * 300, "x " * 20]), *EDGE_CASE_DOCS]


@pytest.fixture(scope="module")
def planted(small_export, tmp_path_factory):
    long_text = generate_text("long", 40_000)
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        (5000, long_text),
        (5001, f"{long_text[:90_000]} edit {long_text[100_000:]}"),
        (5002, f"{generate_text('twice', 35)} between {generate_text('twice', 35)}"),
        *(
            (5010 + n, f"{generate_text(n, 20)} {generate_text('short', 34)} {n}")
            for n in range(2)
        ),
        *[(5020, generate_text("row", 50))] * 5,
    ]
    return docs, write_documents(tmp_path_factory.mktemp("planted"), docs)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("ab\0", max_size=40).map(str.encode) | st.binary(max_size=20),
        max_size=6,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    expected = [
        offset + start
        for offset, text in zip(bounds.tolist(), texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert suffix_arrays(data, bounds).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=30), max_size=5),
    st.integers(1, 4),
    st.integers(0, 4),
)
def test_runs_partition_windows_and_equal_windows_share_a_minimiser(
    texts, ngram_size, extra_width
):
    sequences = ByteSequences(pa.array(texts, pa.string()))
    width = ngram_size + extra_width
    data = sequences.data.tobytes()
    minimisers = {}
    starts = []
    for _, start, end, minimiser in zip(
        *find_minimiser_runs(sequences, width, ngram_size)
    ):
        run_windows = [data[pos : pos + width] for pos in range(start, end)]
        assert len(set(run_windows)) == len(run_windows)
        assert all(
            minimisers.setdefault(window, minimiser) == minimiser
            for window in run_windows
        )
        starts += range(start, end)
    assert starts == find_window_starts(sequences.bounds, width)[0].tolist()


def test_repeated_passages_match_brute_force(spark, planted):
    docs, input_dir = planted
    expected = Counter(
        (*row[:-1], sha256(row[-1])) for row in reference_word_dedup(docs, 35)
    )
    assert counted(repeated_passages(spark, input_dir)) == expected


def test_earlier_matches_match_brute_force(spark, planted):
    docs, input_dir = planted
    expected = Counter(
        (*row[:-1], sha256(row[-1])) for row in reference_byte_dedup(docs, 50)
    )
    assert counted(earlier_matches(spark, input_dir)) == expected


def test_word_dedup_is_exact_across_split_buckets(spark, no_broadcast):
    docs = generate_overlapping_docs()
    rows = remove_repeated_passages(
        documents(spark, docs), window=6, bucket_bytes=60
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in rows
    )
    assert actual == Counter(reference_word_dedup(docs, 6))
    assert all(row.text_hash == row.spans == "mine" for row in rows)


def test_byte_dedup_is_exact_across_split_buckets(spark, no_broadcast):
    docs = generate_overlapping_docs()
    rows = remove_earlier_matches(
        documents(spark, docs), min_length=13, lane_bytes=100
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed), r.kept_bytes) for r in rows
    )
    assert actual == Counter(reference_byte_dedup(docs, 13))
    assert all(row.text_hash == row.spans == "mine" for row in rows)


def test_preserves_whitespace_around_remaining_words(spark):
    docs_df = documents(
        spark, [(1, " one\n\na b\tc two\n"), (2, "a  b c"), (3, None), (4, " x ")]
    )
    deduped_df = remove_repeated_passages(docs_df, window=3).select("doc_id", "text")
    assert dict(deduped_df.collect()) == {1: " one\n\ntwo\n", 2: "", 3: None, 4: " x "}


def test_split_multibyte_character_becomes_replacement_character(spark):
    docs_df = documents(spark, [(1, "abcdé"), (2, "<abcdè>"), (3, None)])
    deduped_df = remove_earlier_matches(docs_df, min_length=4).select("doc_id", "text")
    assert dict(deduped_df.collect()) == {1: "abcdé", 2: "<�>", 3: None}
