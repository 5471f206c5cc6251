"""Score documents with a hashed maximum-entropy language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lower-cased, and one end token is appended per text.
The softmax over words is factored through classes (Goodman, "Classes for fast maximum entropy
training", 2001). The logits of each branch decision are the class's unigram priors plus one weight
row per n-gram or skip-gram feature of the context, indexed by hashing the feature with the class
(Mikolov and others, "Strategies for training large scale neural network language models", 2011).

The most frequent words form a shortlist with one outcome each. All other words, including unknown
ones, are hashed into additional outcomes, so that they are also conditioned on the context. Words
in a hashed outcome share its probability in proportion to their add-one counts. The model therefore
has a fixed size, while the full word counts stay in a table. With all weights zero, it reduces to
the add-one unigram model with one unknown word per hashed outcome.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from dishlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    split_words,
    hash_words,
)
from dishlake.llm.corpus import (
    limit_arrow_batch_size,
    freeing_shuffles,
    get_shuffle_partitions,
    stage,
    text_or_empty,
)
from dishlake.llm.word_classes import BRANCHING_FACTOR, ClassTree, build_class_tree
from dishlake.operators.joins import skew_join

# Cannot collide with a real word, because words are lower-cased.
END = "END"
# Each feature lists the lags of its context words: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
SHORTLIST_WORDS = 1 << 17
RARE_OUTCOMES = 1 << 12
HASH_BITS = 18
UPDATES = 4
TOKENS_PER_TASK = 2_500_000

# Pseudo-count for every weight, which regularises weights with few observations.
_PRIOR_COUNT = 6.0
_NUM_GRADIENT_BLOCKS = 128
_BATCH_TOKENS = 3072
_BATCHES_PER_SORT = 32
_CACHE_LINE_BYTES = 64
# Weight lookups dominate task time, so weights are quantised to one byte with this step size.
_QUANTISATION_STEP = np.float32(1 / 32)


class _BranchDecisions(NamedTuple):
    """The class-tree decisions for a batch of tokens, with unnormalised branch probabilities."""

    text: np.ndarray
    branch: np.ndarray
    rows: list[np.ndarray]
    odds: np.ndarray
    seed: np.ndarray


@dataclass(frozen=True)
class Predictor:
    """The model parameters sent to every task. Their size does not depend on the corpus.

    ``rare_masses`` holds the sum of the add-one word counts for each hashed outcome.
    ``weights`` are quantised to integer multiples of ``_QUANTISATION_STEP``.
    """

    words: pa.Array
    counts: np.ndarray
    rare_masses: np.ndarray
    tree: ClassTree
    features: Sequence[Sequence[int]]
    weights: np.ndarray

    def outcomes(self, tokens: pa.Array) -> np.ndarray:
        outcomes = pc.index_in(tokens, self.words).fill_null(-1).to_numpy().copy()
        if (is_rare := outcomes < 0).any():
            outcomes[is_rare] = len(self.words) + _hash_to_buckets(
                tokens.filter(is_rare), len(self.rare_masses)
            )
        return outcomes

    def choices(
        self, tokens: pa.Array, offsets: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[_BranchDecisions]:
        """Yield the branch decisions on each token's path through the class tree, in batches."""
        hashes = hash_words(tokens)
        text_indices = offsets_to_parent_indices(offsets)
        depths = np.diff(self.tree.bounds).astype(np.uint8)
        class_salts = mix64(np.arange(len(self.tree.priors), dtype=np.uint64))
        shift = np.uint64(65 - len(self.weights).bit_length())
        lags = {lag for feature in self.features for lag in feature}
        for start in range(0, len(hashes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            indices = np.arange(*batch.indices(len(hashes)))
            position, depth = indices - offsets[text_indices[batch]], depths[
                outcomes[batch]
            ].astype(np.int64)
            lagged_hashes = {
                lag: hashes.take(indices - lag, mode="clip") * (position >= lag)
                for lag in lags
            }
            token_indices = np.arange(len(indices)).repeat(depth)
            path = self.tree.choices.take(
                concat_ranges(self.tree.bounds.take(outcomes[batch]), depth)
            )
            classes = (path // BRANCHING_FACTOR).astype(np.int64)
            salt = class_salts.take(classes)
            seed = hashes[batch] + position.view(np.uint64)
            quantised_logits = np.zeros((len(path), BRANCHING_FACTOR), np.int16)
            weight_rows = []
            for feature_id, feature in enumerate(self.features, 1):
                context_hash = np.uint64(feature_id)
                for lag in feature:
                    context_hash = mix64(context_hash + lagged_hashes[lag])
                seed ^= context_hash
                weight_rows.append(
                    (
                        (context_hash.take(token_indices) ^ salt) * GOLDEN_RATIO_64
                        >> shift
                    ).view(np.int64)
                )
                quantised_logits += self.weights.take(weight_rows[-1], axis=0)
            logits = quantised_logits * _QUANTISATION_STEP
            logits += self.tree.priors.take(classes, axis=0)
            odds = np.exp(logits, out=logits)
            branch = path - classes * BRANCHING_FACTOR
            yield _BranchDecisions(
                text_indices[batch].take(token_indices),
                branch,
                weight_rows,
                odds,
                seed.take(token_indices) + salt,
            )

    def aligned(self) -> Predictor:
        """Return a copy aligned so that no row of weights or priors spans two cache lines."""
        tree = self.tree._replace(priors=_align_to_cache_line(self.tree.priors))
        return replace(self, tree=tree, weights=_align_to_cache_line(self.weights))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds every training ``word`` with its ``count``."""

    predictor: Predictor
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs_df: DataFrame,
    features: Sequence[Sequence[int]] = FEATURES,
    shortlist_words: int = SHORTLIST_WORDS,
    hash_bits: int = HASH_BITS,
    updates: int = UPDATES,
) -> LanguageModel:
    """Train on the ``text`` column for one epoch, divided into ``updates`` gradient steps.

    Each task sums the gradient over its documents, and a shuffle aggregates the sums by block.
    Gradients are integers, so the model does not depend on partitioning or task retries.
    Null text is treated as empty, duplicate rows are each counted, and empty input produces a
    model with an empty vocabulary.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs_df.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "word string, count bigint")
    vocabulary_df = stage(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    n_tokens, n_distinct = (
        vocabulary_df.agg(F.sum("count"), count("*")).na.fill(0).first()
    )

    words, counts = _build_shortlist(vocabulary_df, shortlist_words)
    rare_masses = _compute_rare_masses(
        vocabulary_df, words, counts, min(n_distinct - len(words), RARE_OUTCOMES) or 1
    )
    weights = np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32)
    tree = build_class_tree(np.append(counts + 1, rare_masses))
    predictor = Predictor(
        words, counts, rare_masses, tree, features, _quantise_weights(weights)
    )

    pseudo_counts = np.full_like(weights, _PRIOR_COUNT)
    for step in range(updates if n_tokens else 0):
        n_tasks = min(
            math.ceil(n_tokens / updates / TOKENS_PER_TASK),
            get_shuffle_partitions(spark),
        )
        minibatch_df = texts_df.where(
            pmod(xxhash64("text"), lit(updates)) == step
        ).coalesce(n_tasks)
        observed, expected = _compute_gradient_counts(minibatch_df, predictor)
        # The gradient is observed - expected. It is applied as a log-ratio, scaled by each weight's
        # accumulated counts, and damped because the features of a token overlap.
        weights += np.log(
            (observed + pseudo_counts) / (expected + pseudo_counts)
        ) / math.sqrt(len(features))
        pseudo_counts += (observed + expected) / 4
        predictor = replace(predictor, weights=_quantise_weights(weights))
    return LanguageModel(predictor, vocabulary_df, n_tokens, n_distinct)


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with only ``doc_id`` and these columns.

    - ``n_tokens``: the number of tokens, of which ``n_known`` are in the training vocabulary.
    - ``score``: the log10 probability of the whole text under the model.
    - ``base_score``: the log10 probability under the add-one unigram model.

    Null or empty text is scored as the end token alone. Ids may be null or duplicated.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    predictor = model.predictor
    mass = model.train_tokens + model.distinct_tokens + 1
    texts_df = docs_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    scored_df = texts_df.mapInArrow(
        partial(_score_batches, predictor=predictor, mass=mass),
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        "rare array<string>",
    )
    scored_df = stage(
        scored_df.withColumn("row", monotonically_increasing_id()), "scores"
    )

    # Words outside the shortlist were scored as unknown, so correct for their vocabulary counts.
    rare_words_df = scored_df.select("row", explode("rare").alias("word"))
    corrections_df = (
        skew_join(rare_words_df, model.vocabulary, "word", spread_by="row")
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    return scored_df.join(corrections_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(known, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )


def _quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / _QUANTISATION_STEP).clip(-127, 127).astype(np.int8)


def _align_to_cache_line(array: np.ndarray) -> np.ndarray:
    buffer = np.empty(array.nbytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    aligned = (
        buffer[offset : offset + array.nbytes].view(array.dtype).reshape(array.shape)
    )
    aligned[:] = array
    return aligned


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    return split_words(pc.binary_join_element_wise(lowercased, END, " "))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            _tokenise(batch["text"])[0].value_counts().flatten(), ["word", "count"]
        )


def _build_shortlist(
    vocabulary_df: DataFrame, size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``size`` of the most frequent words, with their counts.

    Words are sorted alphabetically, so that those with a common prefix share their classes.
    """
    frequency_bin = floor(16 * log2("count"))
    n_selected, min_bin = 0, math.inf
    for bin_index, n_words in sorted(
        vocabulary_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if n_selected < size:
            n_selected = n_selected + n_words
            min_bin = bin_index
    top_words_df = (
        vocabulary_df.where(frequency_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    table = top_words_df.toArrow().sort_by("word")
    return table["word"].combine_chunks().cast(pa.string()), table["count"].to_numpy()


def _hash_to_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    return (hash_words(words) % np.uint64(n_buckets)).view(np.int64)


def _compute_bucket_masses(
    words: pa.Array, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    masses = np.zeros(n_buckets, np.int64)
    if len(words):
        np.add.at(
            masses, _hash_to_buckets(words.cast(pa.string()), n_buckets), counts + 1
        )
    return masses


def _compute_rare_masses(
    vocabulary_df: DataFrame,
    shortlist: pa.Array,
    shortlist_counts: np.ndarray,
    n_buckets: int,
) -> np.ndarray:
    """Sum the add-one counts of non-shortlist words per hashed outcome, plus one unknown word each."""

    def sum_partition_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(n_buckets, np.int64)
        for batch in batches:
            masses += _compute_bucket_masses(
                batch["word"], batch["count"].to_numpy(), n_buckets
            )
        yield pa.record_batch(
            {"outcome": masses.nonzero()[0], "mass": masses[masses > 0]}
        )

    partial_masses_df = vocabulary_df.mapInArrow(
        sum_partition_masses, "outcome bigint, mass bigint"
    )
    rare_masses = 1 - _compute_bucket_masses(shortlist, shortlist_counts, n_buckets)
    for outcome, mass in partial_masses_df.groupBy("outcome").sum("mass").collect():
        rare_masses[outcome] += mass
    return rare_masses


def _compute_gradient_counts(texts_df: DataFrame, predictor: Predictor) -> np.ndarray:
    """Return the observed and expected counts of each weight's branch over the texts."""
    schema = "block int, counts binary"
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_branches, predictor=predictor), schema
    )
    with freeing_shuffles(texts_df.sparkSession):
        block_sums = (
            partial_counts_df.repartition("block")
            .mapInArrow(_sum_gradient_blocks, schema)
            .toArrow()
        )
    counts = np.zeros((len(predictor.weights), 2, BRANCHING_FACTOR), np.float32)
    for block, data in zip(block_sums["block"], block_sums["counts"]):
        counts.reshape(_NUM_GRADIENT_BLOCKS, -1)[block.as_py()] = np.frombuffer(
            data.as_py(), "<f4"
        )
    return counts.swapaxes(0, 1)


def _count_branches(
    batches: Iterator[pa.RecordBatch], predictor: Predictor
) -> Iterator[pa.RecordBatch]:
    """Yield blocks holding each weight row's observed branch counts, then its expected counts."""
    predictor = predictor.aligned()
    counts = np.zeros(2 * predictor.weights.size, np.uint32)
    code_dtype = np.min_scalar_type(counts.size * BRANCHING_FACTOR)
    for batch in batches:
        tokens, offsets = _tokenise(batch["text"])
        decision_batches = predictor.choices(
            tokens, offsets, predictor.outcomes(tokens)
        )
        while encoded := [
            _encode_branch_samples(decisions, code_dtype)
            for decisions in islice(decision_batches, _BATCHES_PER_SORT)
        ]:
            # Sorting first is much faster than random-access updates to a large array.
            codes = np.concatenate(encoded)
            codes.sort()
            run_offsets = find_run_offsets(codes)
            codes = codes.take(run_offsets[:-1])
            run_lengths = np.diff(run_offsets).astype(np.uint32)
            row_starts = codes // BRANCHING_FACTOR**2 * (2 * BRANCHING_FACTOR)
            np.add.at(
                counts,
                row_starts + (codes // BRANCHING_FACTOR & BRANCHING_FACTOR - 1),
                run_lengths,
            )
            np.add.at(
                counts,
                row_starts + BRANCHING_FACTOR + (codes & BRANCHING_FACTOR - 1),
                run_lengths,
            )
    for block, values in enumerate(counts.reshape(_NUM_GRADIENT_BLOCKS, -1)):
        yield _build_block_batch(block, values)


def _encode_branch_samples(
    decisions: _BranchDecisions, code_dtype: np.dtype
) -> np.ndarray:
    """Pack (weight row, observed branch, sampled branch) into one integer per feature and decision.

    One sample from the model per decision gives an unbiased estimate of the expected counts.
    """
    cumulative_odds = np.tri(BRANCHING_FACTOR, dtype=np.float32) @ decisions.odds.T
    uniform = (mix64(decisions.seed) >> np.uint64(41)).astype(np.float32) / np.float32(
        2**23
    )
    sampled_branch = (
        (cumulative_odds[:-1] <= uniform * cumulative_odds[-1])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
    branch_codes = (decisions.branch * BRANCHING_FACTOR + sampled_branch).astype(
        code_dtype
    )
    return (
        np.array(decisions.rows, code_dtype) * BRANCHING_FACTOR**2 + branch_codes
    ).ravel()


def _sum_gradient_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_sums = {}
    for batch in batches:
        for block, data in zip(batch["block"].to_pylist(), batch["counts"]):
            block_sums[block] = block_sums.get(block, np.uint64(0)) + np.frombuffer(
                data.as_buffer(), "<u4"
            )
    for block, values in block_sums.items():
        yield _build_block_batch(block, values.astype("<f4"))


def _build_block_batch(block: int, values: np.ndarray) -> pa.RecordBatch:
    counts = to_binary_array(values, np.array([0, len(values)]))
    return pa.record_batch({"block": pa.array([block], pa.int32()), "counts": counts})


def _score_batches(
    batches: Iterator[pa.RecordBatch], predictor: Predictor, mass: int
) -> Iterator[pa.RecordBatch]:
    predictor = predictor.aligned()
    unigram_log_probs = np.log10(
        np.append(predictor.counts + 1, np.ones_like(predictor.rare_masses)) / mass
    )
    within_outcome_log_probs = np.append(
        np.zeros(len(predictor.words)), -np.log10(predictor.rare_masses)
    )
    ones = np.ones(BRANCHING_FACTOR, np.float32)
    for batch in batches:
        tokens, offsets = _tokenise(batch["text"])
        outcomes = predictor.outcomes(tokens)
        is_rare = outcomes >= len(predictor.words)
        rare_offsets = lengths_to_offsets(is_rare)[offsets]
        scores = np.add.reduceat(within_outcome_log_probs[outcomes], offsets[:-1])
        for decisions in predictor.choices(tokens, offsets, outcomes):
            branch_probs = decisions.odds[
                np.arange(len(decisions.branch)), decisions.branch
            ] / (decisions.odds @ ones)
            scores += np.bincount(decisions.text, np.log10(branch_probs), len(scores))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "base_score": np.add.reduceat(
                    unigram_log_probs[outcomes], offsets[:-1]
                ),
                "score": scores,
                "rare": to_list_array(tokens.filter(is_rare), rare_offsets),
            }
        )
