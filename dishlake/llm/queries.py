"""Queries that run each operator over a full table with its production settings.

The input folder contains ``documents.parquet`` and ``embeddings.parquet``. Texts and arrays in the
results are reported as SHA-256 digests, so runs over large corpora are cheap to store and compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from dishlake.llm import pii, secret_scan
from dishlake.llm.bpe import Vocabulary, encode_documents
from dishlake.llm.corpus import read_table, text_or_empty, split_on_whitespace
from dishlake.llm.embedding_dedup import find_near_duplicate_vectors
from dishlake.llm.maxent import score_documents, train_language_model
from dishlake.llm.mixing import mix_sources
from dishlake.llm.quality import score_quality
from dishlake.llm.simhash import find_near_duplicate_groups
from dishlake.llm.spans import Detector
from dishlake.llm.substring_dedup import remove_repeated_passages
from dishlake.llm.suffix_dedup import remove_earlier_matches

TOKENIZER_FILE = "word_bpe_49k.json"
FOLDS, HELD_OUT_FOLD = 7, 2


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    encoded = encode_documents(
        docs, load_production_vocabulary(tokenizers), decoded=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    kept_digest = _digest(split_on_whitespace(text_or_empty()), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all folds but one.

    Folds are assigned by the CRC-32 of the id cast to a string. Rows with a null id belong to no
    fold and are included in the training set.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main signals, whether it is kept, and its quality score."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *signal_columns, "base_failed", "kept", "quality")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's first."""
    groups = find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept", "audited_recall")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans replaced during sanitisation."""
    return _build_span_report(
        pii.sanitise(read_table(spark, folder, "documents")), pii.DETECTORS
    )


def earlier_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes duplicating earlier ones, and a digest of the rest."""
    deduplicated = remove_earlier_matches(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per generic rule and the spans matched by all rules."""
    scanned = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(scanned, secret_scan.GENERIC_RULES)


QUERIES = (
    token_digests,
    repeated_passages,
    language_model_scores,
    mixed_documents,
    quality_verdicts,
    embedding_groups,
    simhash_groups,
    personal_data,
    earlier_matches,
    secrets_found,
)


def _digest(items: Column, separator: str) -> Column:
    return sha2(array_join(items, separator), 256)


def _build_span_report(
    docs: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    """Return span counts and a digest for ``base_detectors``, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    kinds = [detector.kind for detector in base_detectors]
    return docs.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds)), ",").alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )
