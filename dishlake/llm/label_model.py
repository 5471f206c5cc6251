"""Estimate labelling-rule accuracies from their agreement alone, using expectation-maximisation.

Each rule votes good (1) or bad (-1), or abstains (0). Each rule has its own accuracy, and its
errors are assumed independent of the other rules' (Dawid and Skene, 1979; Ratner and others, "Data
programming", 2016). Spark counts the distinct vote patterns over all rows. These counts, at most
``3 ** rule_count`` of them, are sufficient statistics for the estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

MAX_RULES = 12
# Prior accuracy of each rule, and the strength of the prior as a pseudo-count of rows.
PRIOR_ACCURACY = 0.8
PRIOR_ROWS = 20
# Rules are never fully independent, so accuracies are clipped. The upper bound stops one rule from
# outweighing several others, and the lower bound stops a rule's votes from being inverted.
ACCURACY_RANGE = (0.5, 0.99)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_likelihood_ratio = sum(
            votes[i] * _log_odds(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-_log_odds(self.good_share) - log_likelihood_ratio))


def fit_label_model(df: DataFrame, rule_count: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column. Empty input returns the prior."""
    if not 1 <= rule_count <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    pattern_counts = sorted(map(tuple, df.groupBy("votes").count().collect()))
    model = LabelModel(0.5, (PRIOR_ACCURACY,) * rule_count)
    for _ in range(_MAX_ITERATIONS):
        prev_model = model
        model = _run_em_step(model, pattern_counts)
        if math.dist(prev_model.accuracies, model.accuracies) < _TOLERANCE:
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[list[int], int]]
) -> LabelModel:
    weights = [_log_odds(accuracy) for accuracy in model.accuracies]
    good_rows, total_rows = PRIOR_ROWS / 2, PRIOR_ROWS
    correct_votes = [PRIOR_ROWS * PRIOR_ACCURACY] * len(weights)
    total_votes = [PRIOR_ROWS] * len(weights)
    for votes, count in pattern_counts:
        log_likelihood_ratio = sum(
            vote * weight for vote, weight in zip(votes, weights)
        )
        prob_good = 1 / (
            1 + math.exp(-_log_odds(model.good_share) - log_likelihood_ratio)
        )
        good_rows = good_rows + count * prob_good
        total_rows = total_rows + count
        for rule_index, vote in enumerate(votes):
            if vote:
                correct_votes[rule_index] += count * (
                    prob_good if vote > 0 else 1 - prob_good
                )
                total_votes[rule_index] += count
    min_accuracy, max_accuracy = ACCURACY_RANGE
    accuracies = (
        min(max(correct / total, min_accuracy), max_accuracy)
        for correct, total in zip(correct_votes, total_votes)
    )
    return LabelModel(good_rows / total_rows, tuple(accuracies))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
