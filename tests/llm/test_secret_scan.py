"""Tests for the trigram-indexed secret scan against a full scan. All credentials are fake."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishlake.llm.queries import secrets_found
from dishlake.llm.secret_scan import (
    FORMAT_RULES,
    candidates,
    scan_secrets,
    build_trigram_index,
)
from dishlake.llm.spans import Detector
from dishlake.llm.trigram_queries import (
    MATCH_ALL,
    TrigramCondition,
    build_trigram_condition,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    counted,
    documents,
    read_sample_docs,
    sha256,
    format_spans,
    write_documents,
)

REFERENCE_GENERIC_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
REFERENCE_FORMAT_RULES = {rule.kind: (rule.pattern, bool) for rule in FORMAT_RULES}
FRAGMENTS = [
    *(
        "PassWord",
        "passwd",
        "secret: ",
        "token=",
        "toKen=",
        "API_KEY",
        "apikey",
        "AKIA",
    ),
    *(
        "EXAMPLE0",
        "0123456789abcdef",
        "ghp_",
        "xoxb-",
        "eyJexample0.",
        "db://me:pw@",
        "😀",
    ),
    *("-----BEGIN PRIVATE KEY-----", *" =:'\"\n"),
]
REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "cab", "[ab]", "[^a]", ".", "é", "(?=a)", r"\b"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


def holds(condition: TrigramCondition | str, text: str) -> bool:
    if isinstance(condition, str):
        return condition in text.lower()
    return (all if condition.needs_all else any)(
        holds(part, text) for part in condition.parts
    )


def brute_force_scan(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


@settings(deadline=None, max_examples=500, database=None)
@given(
    REGEX_STRATEGY,
    st.lists(st.sampled_from(["a", "B", "ab", "abc", "cab", "é"]), max_size=7),
)
def test_trigram_condition_has_no_false_negatives(pattern, fragments):
    for match in re.finditer(pattern, "".join(fragments)):
        assert holds(build_trigram_condition(pattern), match[0])


def test_trigram_condition_handles_alternation_and_optional_characters():
    condition = build_trigram_condition("(?i)(token|api_?key)=")
    assert all(holds(condition, text) for text in ("TOKEN=", "apikey=", "api_key="))
    assert not any(holds(condition, text) for text in ("token", "key=", "api-key="))
    assert build_trigram_condition("AKIA[A-Z0-9]+") == TrigramCondition(
        True, frozenset({"aki", "kia"})
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|x", r"abc\p{L}", "abc[a&&b]", r"a\vb"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_condition(pattern) == MATCH_ALL


def test_spans_match_full_scan(spark, small_export, tmp_path, no_broadcast):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(30)] * 20 + [50_000]
    ]
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        *enumerate(fuzzed_texts, 5000),
    ]

    def build_expected_row(doc_id, text):
        base_spans = brute_force_scan(text, REFERENCE_GENERIC_RULES)
        kind_counts = Counter(kind for kind, _, _ in base_spans)
        all_spans = format_spans(
            base_spans + brute_force_scan(text, REFERENCE_FORMAT_RULES)
        )
        return (
            doc_id,
            *(kind_counts[kind] for kind in REFERENCE_GENERIC_RULES),
            sha256(format_spans(base_spans)),
            all_spans,
        )

    actual = counted(secrets_found(spark, write_documents(tmp_path, docs)))
    assert actual == Counter(build_expected_row(*doc) for doc in docs)


def test_persisted_index_supports_new_rules(spark, tmp_path):
    docs_df = documents(
        spark,
        [(1, "é pin-1234 é"), (2, "spin in-law"), (3, "pin 1234"), *EDGE_CASE_DOCS],
    )
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = Detector("pin", r"pin-\d+")
    assert candidates(index_df, [build_trigram_condition(rule.pattern)]).count() == 2

    scanned_df = scan_secrets(docs_df, [rule], index_df)
    assert scanned_df.count() == docs_df.count()
    redacted_df = scanned_df.where("text IS DISTINCT FROM redacted_text")
    assert counted(redacted_df, "doc_id", "redacted_text", "text_hash") == {
        (1, "é [PIN] é", "mine"): 1
    }


def test_rules_without_trigrams_need_no_postings(spark):
    scanned_df = scan_secrets(
        documents(spark, [(1, "a 12 b")]), [Detector("number", r"\d+")]
    )
    assert scanned_df.first().redacted_text == "a [NUMBER] b"
