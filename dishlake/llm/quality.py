"""Document quality scoring using weak supervision over heuristic rules.

A filter that requires every rule to pass drops a good document on any single false positive. Here
each rule casts a vote, ``label_model`` learns the rules' accuracies from the corpus, and documents
are kept based on their posterior probability of being good. Only built-in Spark functions are
used, and signals are computed without shuffling text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dishlake.functions.evaluation import let
from dishlake.llm.corpus import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    stage,
    split_on_whitespace,
)
from dishlake.llm.label_model import fit_label_model

REPEAT_WINDOW = 5
# Documents this short or this repetitive are rejected regardless of their votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
MIN_PROBABILITY = 0.5

# Very common function words.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are from at have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas",
}

_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\s\p{L}\p{M}]",
    "n_odd_words": r"""(?:[^\s\p{L}\p{M}.,;:!?'"’“”«»()-]|[,;:!?]{2})\S*""",
}
_SENTENCE_LINE_END = r"""[.!?。]["'”»)]?[^\S\n]*+(?:\n|\z)"""


class LabellingRule(NamedTuple):
    """SQL conditions on the signals for voting bad or good. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    LabellingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    LabellingRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.15 * n_words",
    ),
    LabellingRule(
        "letters",
        bad="n_non_letters > word_chars / 4",
        good="n_non_letters < word_chars / 10",
    ),
    LabellingRule(
        "stop_words", bad="n_stop_words < 2 AND n_words >= 50", good="n_stop_words >= 4"
    ),
    LabellingRule("sentences", bad="n_lines >= 3 AND n_sentence_lines < 0.2 * n_lines"),
    LabellingRule("capitals", bad="n_capitals > 0.5 * word_chars"),
    LabellingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    LabellingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabellingRule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Score each input row, returning its ``DOC_KEY``, the ``compute_text_signals`` fields, and:

    - ``votes``: 1 (good), -1 (bad) or 0 (abstain) from each rule, in order.
    - ``quality``: the posterior probability that the document is good.
    - ``base_failed``: whether ``BASE_FAILURE_CONDITION`` holds.
    - ``kept``: whether ``base_failed`` is false and ``quality`` is at least ``min_probability``.

    Rule accuracies are fitted on distinct texts, so duplicates count only once. Null or empty text
    has no words and is rejected. Ids may be null or duplicated; other columns are ignored.
    """
    signals = select_key_and_text(docs).select(
        *DOC_KEY, inline(array(compute_text_signals(col("text"))))
    )
    votes = (
        when(expr(rule.bad), -1).when(expr(rule.good), 1).otherwise(0) for rule in rules
    )
    with_votes = stage(signals.withColumn("votes", array(*votes)), "votes")
    model = fit_label_model(
        with_votes.select("text_hash", "votes").distinct(), len(rules)
    )
    return with_votes.withColumns(
        {
            "quality": model.posterior(col("votes")),
            "base_failed": expr(BASE_FAILURE_CONDITION),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))


def filter_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, preserving all columns and duplicate rows."""
    rejected = (
        score_quality(docs, rules, min_probability).where("NOT kept").select(*DOC_KEY)
    )
    return join_results(
        docs,
        stage(rejected.distinct(), "rejected"),
        where=lambda result: result.isNull(),
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the labelling rules. Blank lines are ignored.

    - ``word_chars``: code points in words.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word 5-gram that occurs more than once in the text.
    - ``n_odd_words``: words containing anything other than letters and single punctuation marks.
    - ``n_stop_words``: distinct stop words.
    """

    def build_signals(words: Column, lines: Column, reduced_text: Column) -> Column:
        stop_words = sorted(
            {word for word_list in STOP_WORDS.values() for word in word_list.split()}
        )
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(array_intersect(words, lit(stop_words))),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            # Use the full text: line endings also depend on lowercase words, which ``reduced_text`` omits.
            "n_sentence_lines": regexp_count(text, lit(_SENTENCE_LINE_END)),
        } | {
            name: regexp_count(reduced_text, lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Strip each word's leading lowercase letters, leaving about a tenth of typical prose to scan.
    reduced_text = array_join(
        regexp_extract_all(text, lit(r"[\p{Ll} ]*(\S*\s*)"), 1), ""
    )
    parts = struct(
        split_on_whitespace(text).alias("words"),
        lines.alias("lines"),
        reduced_text.alias("marked"),
    )
    return let(
        parts, lambda parsed: build_signals(parsed.words, parsed.lines, parsed.marked)
    )


def _count_repeated_words(words: Column) -> Column:
    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.phrase == prev_ngram.phrase) | (
                ngram.phrase == next_ngram.phrase
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def to_indexed_ngram(window: Column, i: Column) -> Column:
        phrase = concat_ws(" ", *(window[name] for name in shifted_words))
        return struct(phrase.alias("phrase"), i.alias("start"))

    num_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted_words = {
        f"w{i}": F.slice(words, i + 1, num_windows) for i in range(REPEAT_WINDOW)
    }
    windows = arrays_zip(
        *(column.alias(name) for name, column in shifted_words.items())
    )
    # Fast path: most texts have no repeated n-grams, so skip the sort if all hashes are distinct.
    all_distinct = (
        size(array_distinct(transform(windows, lambda w: xxhash64(w)))) == num_windows
    )
    sorted_ngrams = sort_array(transform(windows, to_indexed_ngram))
    return when(all_distinct, 0).otherwise(
        let(let(sorted_ngrams, find_repeated_starts), count_covered_words)
    )
