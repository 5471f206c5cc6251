"""End-to-end pipeline tests and checks common to all queries. All PII is synthetic."""

import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dishlake.llm import queries
from dishlake.llm.__main__ import main
from dishlake.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text, write_documents
from tests.support import get_physical_plan

EXPECTED_COLUMNS = {
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.mixed_documents: "doc_id text lang source n_chars copy",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "base_failed kept quality",
    queries.embedding_groups: "vec_id n_links component_id kept audited_recall",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.earlier_matches: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.secrets_found: "doc_id n_assign n_access n_hex base_sha256 spans",
}
UDF_FREE_QUERIES = (
    queries.mixed_documents,
    queries.quality_verdicts,
    queries.personal_data,
)


@pytest.fixture(scope="module")
def empty_tables(small_export, tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_export}/{name}").empty_table(), table_dir / name
        )
    return str(table_dir)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_plan_schema_and_result_on_empty_tables(
    spark, empty_tables, written_plans, query
):
    result_df = query(spark, empty_tables)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert not re.search("Cartesian|NestedLoop", plans)
    assert bool(re.search("Python|InArrow|InPandas", plans)) == (
        query not in UDF_FREE_QUERIES
    )
    assert result_df.columns == EXPECTED_COLUMNS[query].split()
    assert all(
        dtype == "bigint"
        for name, dtype in result_df.dtypes
        if re.search("^n_|_id$", name)
    )
    assert result_df.collect() == []


def test_cli_writes_query_result(spark, small_export, tmp_path):
    main(["secrets_found", small_export, str(tmp_path / "secrets")])
    input_metadata = pq.read_metadata(f"{small_export}/documents.parquet")
    assert len(pq.read_table(tmp_path / "secrets")) == input_metadata.num_rows


def test_pipeline_runs_on_empty_table(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name, stage):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCS, (1, generate_text("long", 30_000) + " ann@example.org")],
    )
    result_df = materialize(stage(spark, docs_df, ""))
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert {(row.spans, row["copy"], row["a.b"]) for row in result_df.collect()} == {
        ("mine",) * 3
    }


def test_pipeline_deduplicates_filters_redacts_resamples_and_tokenises(spark, tmp_path):
    clean_docs = [
        (n, f"{generate_text(n, 2000)} Write to user{n}@example.org.")
        for n in range(60)
    ]
    duplicates = [(100 + n, text) for n, text in clean_docs[:20]]
    near_duplicates = [
        (200 + n, text.replace("Write to", "WRITE  TO"))
        for n, text in clean_docs[20:40]
    ]
    spam_docs = [(300 + n, f"buy{n} now " * 50) for n in range(20)]
    input_dir = write_documents(
        tmp_path, [*clean_docs, *duplicates, *near_duplicates, *spam_docs]
    )

    rows = corpus_pipeline.run(spark, input_dir).collect()
    ids = [row.doc_id for row in rows]
    assert set(ids) < set(range(60)) and 25 < len(set(ids)) < len(ids)
    assert all(
        "email</w>" in row.decoded_text and "@" not in row.decoded_text for row in rows
    )
    assert all(row.n_tokens == len(row.token_ids) > 2000 for row in rows)
