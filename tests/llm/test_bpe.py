"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dishlake.llm.arrays import flatten_bytes
from dishlake.llm.bpe import Vocabulary, decode_documents, encode_documents
from dishlake.llm.bpe_merges import MergeTable
from dishlake.llm.queries import token_digests
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    counted,
    documents,
    generate_text,
    read_sample_docs,
    sha256,
    write_documents,
)
from tests.support import get_physical_plan

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "aaaaa",
        "!!",
    ),
    *" \n\t\r\x1c\x85  　̸́İΣßé😀語1²",
    *("the", "The", "ing", "  "),
]


@cache
def tokenizers(name: str) -> tuple[Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    return Vocabulary(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocabulary, reference = tokenizers(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_latin_characters_and_long_repeats_match_reference(name):
    texts = [f"A{c}b {c}{c} 1{c}. {c}" for c in map(chr, range(0x400))]
    assert_matches_reference_tokenizer(
        name, [*texts, "a" * 50_001, "the" * 9_000, " " * 9_000, "=-" * 9_000]
    )


def test_splits_at_byte_pairs_absent_from_all_tokens():
    alphabet = [chr(byte) for byte in range(256)]
    ids = {token: token_id for token_id, token in enumerate([*alphabet, "ab", "abc"])}
    merges = MergeTable(ids, [["a", "b"], ["ab", "c"]], alphabet, suffix="")
    pieces = flatten_bytes(pa.array(["abcabxa", "bc"]))
    assert merges.fragments(*pieces)[1].nonzero()[0].tolist() == [0, 3, 5, 6, 7]
    assert merges.encode(*pieces)[0].tolist() == [
        ids[t] for t in "abc ab x a b c".split()
    ]


def test_token_digests_match_reference_on_sample_and_edge_cases(
    spark, small_export, tmp_path
):
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        (1, generate_text("long", 60_000)),
    ]
    reference = tokenizers(WORDS)[1]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    result = token_digests(spark, write_documents(tmp_path, docs))
    assert counted(result) == Counter(build_expected_row(*doc) for doc in docs)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(result)


def test_byte_level_round_trip_preserves_other_columns(spark):
    vocabulary = tokenizers(BYTES)[0]
    docs = documents(spark, EDGE_CASE_DOCS).withColumnRenamed("node", "token_ids")
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert all(
        row.decoded_text == (row.text or "") and row["a.b"] == "mine" for row in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids = spark.sql("VALUES (array(64, NULL, -1, 999999, 65)), (NULL) AS t(token_ids)")
    decoded = decode_documents(ids, tokenizers(BYTES)[0])
    assert counted(decoded, "decoded_text") == {("ab",): 1, ("",): 1}


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(tokenizers(BYTES)[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(tmp_path / "other.json")
