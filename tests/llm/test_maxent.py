"""Tests for the maximum-entropy language model: counts, normalisation and held-out accuracy."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dishlake.llm.maxent import (
    END,
    _count_branches,
    score_documents,
    train_language_model,
)
from dishlake.llm.queries import language_model_scores
from dishlake.llm.word_classes import BRANCHING_FACTOR, build_class_tree
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    documents,
    generate_text,
    read_sample_docs,
    words,
    write_documents,
)

SMALL_MODEL_PARAMS = {"shortlist_words": 40, "hash_bits": 14}


def counting_text(seed: int) -> str:
    """Return a text in which each word determines the next, except for a final rare word."""
    return (
        " ".join(f"w{(seed + step) % 30}" for step in range(40)) + f" rare{seed % 90}"
    )


@pytest.fixture(scope="module")
def training_docs():
    return [(doc_id, counting_text(doc_id)) for doc_id in range(180)]


@pytest.fixture(scope="module")
def model(spark, training_docs):
    return train_language_model(documents(spark, training_docs), **SMALL_MODEL_PARAMS)


def compute_unigram_scores(training_texts, texts):
    """Yield each text's token count, in-vocabulary token count and add-one smoothed score."""
    counts = Counter(
        t for text in training_texts for t in [*words(ascii_lower(text)), END]
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*words(ascii_lower(text)), END]]
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), round(score, 5)


def test_counts_are_exact_and_model_beats_unigram_on_held_out_text(
    spark, export, tmp_path
):
    docs = [
        *read_sample_docs(export),
        *EDGE_CASE_DOCS,
        (5000, generate_text("long", 50_000)),
        (5001, "END end"),
    ]
    held_out_mask = [
        i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs
    ]
    training_texts = [
        text for (_, text), held_out in zip(docs, held_out_mask) if not held_out
    ]
    scores = compute_unigram_scores(training_texts, [text for _, text in docs])
    rows = language_model_scores(spark, write_documents(tmp_path, docs)).collect()

    actual = Counter((*row[:4], round(row.base_score, 5)) for row in rows)
    assert actual == Counter(
        (i, held_out, *score)
        for (i, _), held_out, score in zip(docs, held_out_mask, scores)
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(words(t)) + 1 for t in training_texts)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.8 * len(
        held_out_rows
    )


def test_learns_word_order_and_counts_rare_words(spark, model, training_docs):
    shuffled = counting_text(7).split()
    random.Random(0).shuffle(shuffled)
    texts = [counting_text(7), " ".join(shuffled), "rare3 unheard rare3"]
    rows = sorted(score_documents(documents(spark, enumerate(texts)), model).collect())
    expected = compute_unigram_scores([text for _, text in training_docs], texts)
    assert [(r.n_tokens, r.n_known, round(r.base_score, 5)) for r in rows] == list(
        expected
    )
    assert "rare3" not in model.predictor.words.to_pylist()
    assert rows[0].score > rows[0].base_score / 3 and rows[1].score < rows[1].base_score


def test_context_distinguishes_words_outside_shortlist(spark):
    docs = [
        (n, f"{'so ' * (n % 7 + 1)}cue{n % 4} cue{n % 4} rare{n % 4}")
        for n in range(400)
    ]
    docs += [(1000 + n, f"other{n}") for n in range(100)]
    model = train_language_model(
        documents(spark, docs), shortlist_words=6, hash_bits=14
    )
    assert not any(
        word.startswith("rare") for word in model.predictor.words.to_pylist()
    )
    texts = [f"so cue0 cue0 rare{n}" for n in range(4)]
    matching, *others = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    assert all(matching.score > other.score + 0.5 for other in others)


def test_shortlist_is_full_and_outcome_masses_match_vocabulary_counts(model):
    predictor = model.predictor
    vocabulary = model.vocabulary.toArrow()
    assert len(predictor.words) == SMALL_MODEL_PARAMS["shortlist_words"]
    masses = np.append(predictor.counts + 1, predictor.rare_masses - 1)
    outcomes = predictor.outcomes(vocabulary["word"].combine_chunks())
    assert np.array_equal(
        np.bincount(outcomes, vocabulary["count"].to_numpy() + 1, len(masses)), masses
    )


def test_next_word_probabilities_sum_to_one(model):
    predictor = model.predictor
    oov_words = [f"unheard{i}" for i in range(2000)]
    word_by_outcome = dict(zip(predictor.outcomes(pa.array(oov_words)), oov_words))
    candidates = [*predictor.words.to_pylist(), *word_by_outcome.values()]
    tokens = pa.array([token for word in candidates for token in ("w1", "w2", word)])
    bounds = np.arange(0, len(tokens) + 1, 3)
    outcomes = predictor.outcomes(tokens)

    def compute_sequence_probs(n_tokens: int, text_bounds: np.ndarray) -> np.ndarray:
        (choices,) = predictor.choices(
            tokens[:n_tokens], text_bounds, outcomes[:n_tokens]
        )
        branch_probs = choices.odds[
            np.arange(len(choices.branch)), choices.branch
        ] / choices.odds.sum(axis=1)
        return np.exp(np.bincount(choices.text, np.log(branch_probs)))

    next_word_probs = compute_sequence_probs(
        len(tokens), bounds
    ) / compute_sequence_probs(2, np.array([0, 2]))
    assert next_word_probs.sum() == pytest.approx(1, abs=1e-5)
    assert candidates[next_word_probs.argmax()] == "w3"


def test_gradient_counts_each_branch_choice_once_per_feature(model):
    predictor = model.predictor
    text = " ".join(map(counting_text, range(3000)))
    blocks = _count_branches(iter([pa.record_batch({"text": [text]})]), predictor)
    counts = np.frombuffer(
        b"".join(block["counts"][0].as_py() for block in blocks), "<u4"
    )
    observed, expected = counts.reshape(-1, 2, BRANCHING_FACTOR).swapaxes(0, 1)

    tokens = pa.array([*text.split(), END])
    reference_counts = np.zeros_like(observed)
    for choices in predictor.choices(
        tokens, np.array([0, len(tokens)]), predictor.outcomes(tokens)
    ):
        for feature_rows in choices.rows:
            np.add.at(reference_counts, (feature_rows, choices.branch), 1)
    assert np.array_equal(observed, reference_counts)
    assert np.array_equal(expected.sum(axis=1), reference_counts.sum(axis=1))


def test_training_does_not_depend_on_partitioning(
    spark, model, training_docs, monkeypatch
):
    monkeypatch.setattr("dishlake.llm.maxent.TOKENS_PER_TASK", 100)
    retrained = train_language_model(
        documents(spark, training_docs, partitions=5), **SMALL_MODEL_PARAMS
    )
    assert np.array_equal(retrained.predictor.weights, model.predictor.weights)


def test_model_trained_on_empty_corpus_scores_documents(spark):
    untrained = train_language_model(documents(spark, []), **SMALL_MODEL_PARAMS)
    rows = score_documents(documents(spark, [(1, "a b")]), untrained).collect()
    assert rows == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    "masses", [[1], [10**13] + [1] * 99, [1] * 99 + [10**13], range(1, 5000)]
)
def test_class_priors_multiply_to_unigram_probabilities(masses):
    masses = np.array(masses)
    tree = build_class_tree(masses)
    leaf_probs = np.exp(
        np.add.reduceat(tree.priors.ravel()[tree.choices], tree.bounds[:-1])
    )
    assert leaf_probs == pytest.approx(masses / masses.sum(), rel=1e-4)
