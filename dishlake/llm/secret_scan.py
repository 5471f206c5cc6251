"""Credential scanning using a trigram inverted index.

Each rule's regex is compiled to a Boolean condition on trigrams. Intersecting their posting lists
gives the candidate texts, and the regex runs only on those. A rule with no required trigrams, such
as one matching a long run of hex digits, falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    regexp_extract,
)

from dishlake.llm.arrays import flatten_bytes, to_list_array, find_run_offsets
from dishlake.llm.corpus import (
    join_results,
    limit_arrow_batch_size,
    document_key,
    select_key_and_text,
    stage,
    text_or_empty,
)
from dishlake.llm.spans import Detector, find_spans, replace_spans
from dishlake.llm.trigram_queries import (
    MATCH_ALL,
    TrigramCondition,
    build_trigram_condition,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

GENERIC_RULES = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda m: length(regexp_extract(m, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Detector(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    Detector("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Detector("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Detector("url_password", r"(?<=:)//[^\s/:@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists: an integer-encoded ``trigram`` and hashes of ``texts`` containing it.

    Posting lists are built per batch of documents, so even the most frequent trigram produces no
    oversized row and no shuffle is needed. The full index can be persisted and reused with any
    rules. If ``only`` is given, just those trigrams are indexed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    trigram_codes = (
        None if only is None else [_encode_trigram(trigram) for trigram in only]
    )
    texts = select_key_and_text(docs).select("text_hash", "text")
    return texts.mapInArrow(
        partial(_build_postings, only=trigram_codes), "trigram int, texts array<bigint>"
    )


def candidates(index: DataFrame, conditions: Sequence[TrigramCondition]) -> DataFrame:
    """Return each ``text_hash`` that satisfies at least one condition other than ``MATCH_ALL``.

    ``meets`` contains one Boolean per condition, and is always false for ``MATCH_ALL``.
    """
    trigram_codes = [
        _encode_trigram(trigram) for trigram in _collect_trigrams(conditions)
    ]
    postings = index.where(col("trigram").isin(trigram_codes))
    entries = postings.select("trigram", explode("texts").alias("text_hash"))
    text_trigrams = entries.groupBy("text_hash").agg(
        collect_set("trigram").alias("held")
    )
    match_flags = array(
        *(lit(False) if c == MATCH_ALL else _condition_to_column(c) for c in conditions)
    )
    return text_trigrams.where(array_contains(match_flags, True)).select(
        "text_hash", match_flags.alias("meets")
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[Detector] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add the ``spans`` of detected secrets and a ``redacted_text`` column to every row.

    ``index`` is a prebuilt index from ``build_trigram_index`` that covers the documents. If it is
    omitted, one is built for the trigrams the rules require. Null text has no spans and stays
    null. Ids are ignored, and identical texts get identical spans. Other columns pass through,
    except that existing ``spans`` and ``redacted_text`` columns are overwritten.
    """
    conditions = [build_trigram_condition(rule.pattern) for rule in rules]
    index = (
        build_trigram_index(docs, _collect_trigrams(conditions))
        if index is None
        else index
    )

    def verify_candidates(candidate: Column) -> dict[str, Column]:
        rule_applies = [
            lit(c == MATCH_ALL) | candidate["meets"][i]
            for i, c in enumerate(conditions)
        ]
        return {"spans": find_spans(text_or_empty(), rules, rule_applies)}

    join_key = {"text_hash": document_key()["text_hash"]}
    scanned = join_results(
        docs,
        stage(candidates(index, conditions), "candidates"),
        verify_candidates,
        on=join_key,
    )
    return scanned.withColumn("redacted_text", replace_spans(col("text"), col("spans")))


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode("ascii"))


def _collect_trigrams(conditions: Sequence[TrigramCondition]) -> list[str]:
    return sorted(
        {trigram for condition in conditions for trigram in condition.trigrams()}
    )


def _condition_to_column(condition: TrigramCondition | str) -> Column:
    if isinstance(condition, str):
        return array_contains("held", _encode_trigram(condition))
    return reduce(
        and_ if condition.needs_all else or_, map(_condition_to_column, condition.parts)
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], only: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    is_indexed = np.full(1 << 24, only is None)
    is_indexed[only or []] = True
    for batch in batches:
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        trigrams = (data[:-2].astype(np.int32) << 8 | data[1:-1]) << 8 | data[2:]
        starts = is_indexed[trigrams].nonzero()[0]
        row_indices = np.arange(batch.num_rows).repeat(
            np.diff(starts.searchsorted(offsets))
        )
        within_text = starts + 3 <= offsets[row_indices + 1]
        entries = np.sort(
            (trigrams[starts].astype(np.int64) << 32 | row_indices)[within_text]
        )
        entries = entries[find_run_offsets(entries)[:-1]]
        posting_offsets = find_run_offsets(entries >> 32)
        yield pa.record_batch(
            {
                "trigram": (entries[posting_offsets[:-1]] >> 32).astype(np.int32),
                "texts": to_list_array(
                    batch["text_hash"].take(entries & 0xFFFFFFFF), posting_offsets
                ),
            }
        )
