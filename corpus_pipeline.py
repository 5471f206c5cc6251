"""Five-stage pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the table directory. All but
the last preserve their input columns. The first stage drops null and empty texts and the second
drops duplicate rows; each stage also handles such input when run on its own, as documented by
its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from dishlake.llm.bpe import encode_documents
from dishlake.llm.corpus import read_table, temp_column_name
from dishlake.llm.mixing import mix_sources
from dishlake.llm.pii import sanitise
from dishlake.llm.quality import filter_quality
from dishlake.llm.queries import load_production_vocabulary
from dishlake.llm.simhash import drop_near_duplicates
from dishlake.sources.scratch import materialize_job_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and recompute ``n_chars`` for modified texts."""
    spans_column = temp_column_name()
    redacted_df = sanitise(docs, spans_column=spans_column)
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(spans_column)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle the sources. Upsampled copies keep the original document id."""
    copy_column = temp_column_name()
    return mix_sources(docs, copy_column=copy_column).drop(copy_column)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count and the decoded text."""
    encoded_df = encode_documents(docs, load_production_vocabulary(), decoded=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and released once the next stage is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (name, stage_fn) = stages
        return materialize_job_result(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)
