"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter

from dishlake.llm.pii import RedactionPolicy, sanitise
from dishlake.llm.queries import personal_data
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_sample_docs,
    sha256,
    format_spans,
    write_documents,
)
from tests.support import get_physical_plan


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *(
        "ann@example.org",
        "_b@c.d",
        "192.0.2.1",
        "0255.1.1.256",
        "4111 1111 1111 1111",
        "+1 (555) ",
    ),
    *("555-0100", "0000", "😀", "é", "x", "7", *" .-@+\n"),
]


def entities(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entities_match_brute_force(spark, small_export, tmp_path):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(30)] * 20 + [20_000]
    ]
    docs = [
        *read_sample_docs(small_export),
        *EDGE_CASE_DOCS,
        *enumerate(fuzzed_texts, 5000),
    ]
    result_df = personal_data(spark, write_documents(tmp_path, docs))
    assert not re.search(r"Exchange .*\btext#", get_physical_plan(result_df))
    rows = result_df.collect()

    def build_expected_row(doc_id, text):
        kind_counts = Counter(kind for kind, _, _ in entities(text))
        return (
            doc_id,
            *(kind_counts[kind] for kind in REFERENCE_PII_RULES),
            sha256(format_spans(entities(text))),
        )

    assert Counter(row[:-1] for row in rows) == Counter(
        build_expected_row(*doc) for doc in docs
    )
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PII_RULES
        ]
        assert sha256(",".join(base_spans)) == row.base_sha256


def test_quasi_identifiers_are_generalised_or_redacted(spark, no_broadcast):
    filler = generate_text("far", 80)
    long_runs = f"{'1' * 200_000} {'a.' * 100_000}"
    identifying_docs = [
        (n, f"Ask {n} Bakerly of Xylo at b@example.org. {filler} BAKERLY")
        for n in range(4)
    ]
    clean_docs = [
        (100 + n, f"Ask {generate_text(n, 60)} at {filler}") for n in range(60)
    ] + EDGE_CASE_DOCS
    redaction_cases = {
        (10, "Quist wrote once from 192.0.2.7."): "Quist wrote once from [IP].",
        (
            11,
            "😀 4111111111111111@example.org or +1 555 010 0199",
        ): "😀 [EMAIL] or [PHONE]",
        (None, "Pay 4111-1111-1111-1111"): "Pay [CARD]",
        (12, f"{long_runs} b@c.d"): f"{long_runs} [EMAIL]",
    }
    rows = sanitise(
        documents(spark, [*identifying_docs, *clean_docs, *[*redaction_cases] * 3])
    ).collect()

    expected = [
        (n, f"Ask {n} Ba… of [REDACTED] at [EMAIL]. {filler} BA…") for n in range(4)
    ]
    expected += (
        clean_docs
        + [(doc_id, text) for (doc_id, _), text in redaction_cases.items()] * 3
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(row.text_hash == row.start == "mine" for row in rows)


def test_quasi_identifiers_are_detected_at_any_distance_from_entity(spark):
    filler = generate_text("far", 80)
    letters = [
        (i, f"Dear Bakerly, {n} {filler} b@example.org")
        for n, i in enumerate([1, 1, None])
    ]
    notes = [(10 + n, f"Quist {n} q@example.org") for n in range(3)]
    notes += [(13, f"Quist {filler} q@example.org")]
    clean_docs = [(100 + n, f"Dear bar, quite {n} {filler}") for n in range(100)]
    rows = sanitise(documents(spark, [*letters, *notes, *clean_docs])).collect()

    def redact(text: str) -> str:
        return (
            re.sub(r".@\S+", "[EMAIL]", text)
            .replace("Bakerly", "Ba…")
            .replace("Quist", "Qu…")
        )

    expected = Counter((i, redact(text)) for i, text in [*letters, *notes, *clean_docs])
    assert Counter((row.doc_id, row.text) for row in rows) == expected


def test_quasi_identifiers_match_brute_force(spark, no_broadcast):
    rng, policy = random.Random(0), RedactionPolicy()

    def generate_letter(seed: int) -> str:
        person_ids = rng.sample(range(40), rng.randint(0, 2))
        names = [
            f"{chr(97 + n % 26)}yname{n}" for n in person_ids if rng.random() < 0.8
        ]
        addresses = [
            f"p{n}@example.org 192.0.2.{n // 2}x 198.51.100.{n}" for n in person_ids
        ]
        return " ".join([*names, generate_text(seed, 60), *addresses])

    texts = [generate_letter(seed) for seed in range(150)]
    texts += texts[:20]
    entities_by_text = {
        text: {text[start:end] for _, start, end in entities(text)} for text in texts
    }
    forms_by_text = {
        t: {f for w in re.findall(r"\w+", t) for f in (w, f"{w[:2]}…")} for t in texts
    }

    def discloses(entity: str, form: str) -> bool:
        entity_texts = [text for text in texts if entity in entities_by_text[text]]
        cooccurrences = [text for text in entity_texts if form in forms_by_text[text]]
        conditional_prob = len(cooccurrences) / sum(
            form in forms_by_text[text] for text in texts
        )
        disclosure = 1 + math.log(conditional_prob) / math.log(
            len(texts) / len(entity_texts)
        )
        return (
            len(set(cooccurrences)) >= policy.min_texts
            and disclosure > policy.max_disclosure
        )

    def compute_expected_spans(text: str) -> list[tuple[str, int, int]]:
        entity_spans, term_spans = entities(text), []
        for term in re.finditer(r"\w+", text):
            disclosed = [
                entity
                for entity in entities_by_text[text]
                if discloses(entity, term[0])
            ]
            if disclosed and all(
                term.end() <= start or end <= term.start()
                for _, start, end in entity_spans
            ):
                prefix = term[0][:2]
                must_redact = prefix == term[0] or any(
                    discloses(e, f"{prefix}…") for e in disclosed
                )
                term_spans.append(
                    ("redacted" if must_redact else "generalised", *term.span())
                )
        return sorted(entity_spans + term_spans)

    rows = sanitise(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    spans = [
        sorted((span.kind, span.start, span.end) for span in row.spans) for row in rows
    ]
    assert spans == [compute_expected_spans(text) for text in texts]
    assert {"generalised", "redacted"} <= {
        kind for doc_spans in spans for kind, _, _ in doc_spans
    }


def test_disclosure_requires_two_distinct_texts(spark):
    distinct_docs = [(n, f"Bakerly {n} b@example.org") for n in range(2)]
    duplicates = [(10 + n, "Quist q@example.org") for n in range(2)]
    clean_docs = [(100 + n, f"A bar, quite {n}") for n in range(20)]
    rows = (
        sanitise(documents(spark, [*distinct_docs, *duplicates, *clean_docs]))
        .where("doc_id < 100")
        .collect()
    )
    expected = ["Ba… 0 [EMAIL]", "Ba… 1 [EMAIL]", "Quist [EMAIL]", "Quist [EMAIL]"]
    assert sorted(row.text for row in rows) == expected
