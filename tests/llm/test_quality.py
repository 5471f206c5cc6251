"""Tests for quality signals against brute force, and predictions against held-out labels."""

import random
from collections import Counter

import pytest

from dishlake.llm.label_model import fit_label_model
from dishlake.llm.quality import RULES, filter_quality, score_quality
from dishlake.llm.queries import quality_verdicts
from dishlake.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    counted,
    documents,
    generate_text,
    read_sample_docs,
    words,
    write_documents,
)
from tests.support import read_rows


def compute_quality_signals(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_brute_force(spark, small_export, tmp_path):
    phrase = "one two three four five"
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        (5000, f"{generate_text('long', 60_000)} {generate_text('long', 100)}"),
        (5001, "a\r\na\n \n \na\na\r\n"),
        (5002, "x " * 6),
        (5003, f"{phrase} {generate_text(1, 40)} {phrase}"),
        (5004, f"{phrase} {generate_text(1, 39)} {phrase}"),
    ]
    result_df = quality_verdicts(spark, write_documents(tmp_path, docs))
    assert counted(result_df.drop("kept", "quality")) == Counter(
        (i, *compute_quality_signals(t)) for i, t in docs
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_sentence_lines_require_terminal_punctuation(spark):
    texts = [
        "Hello. click here\nSale! buy now\nWhy? read on",
        'it ends.\r\n"so?" \nno. not\nyes!',
    ]
    rows = score_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    rule_index = [rule.name for rule in RULES].index("sentences")
    assert [(row.n_sentence_lines, row.votes[rule_index]) for row in rows] == [
        (0, -1),
        (3, 0),
    ]


def test_predictions_agree_with_held_out_labels(spark, large_export):
    predictions = {
        row.doc_id: row for row in quality_verdicts(spark, large_export).collect()
    }
    labelled = [
        (r["quality"], predictions[r["doc_id"]])
        for r in read_rows(large_export, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)

    def sample_votes(label: int) -> list[int]:
        noisy_votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.7 else 0 for vote in noisy_votes]

    rows = [(sample_votes(1 if rng.random() < 0.8 else -1),) for _ in range(20_000)]
    model = fit_label_model(
        create_literal_df(spark, rows, "votes array<int>"), len(accuracies)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)


def test_filter_tolerates_one_negative_vote_and_drops_corrupted_text(spark):
    clean_docs = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(30)]
    unpunctuated_doc = (100, generate_text(100, 120).replace(".", ""))
    # Synthetic text, deliberately corrupted for this test.
    corrupted_docs = [
        (200 + n, generate_text(n, 120).replace(" ", sep))
        for n, sep in enumerate(["### ", " | "])
    ]
    edge_cases = [clean_docs[0], (None, generate_text(99, 50)), (7, None)]
    docs_df = documents(
        spark, [*clean_docs, unpunctuated_doc, *corrupted_docs, *edge_cases]
    )

    assert score_quality(docs_df).where("doc_id = 100").first().votes.count(-1) == 1
    expected_df = docs_df.where("text IS NOT NULL AND (doc_id < 200 OR doc_id IS NULL)")
    assert counted(filter_quality(docs_df)) == counted(expected_df)
