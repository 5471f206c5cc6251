"""Information-theoretic sanitisation of personally identifiable information (PII).

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers.
Redacting them is not enough when other terms identify them, such as a surname that always appears
with the same address. Following Sánchez and Batet ("C-sanitized: a privacy model for document
redaction and sanitization", 2016), a term t discloses the fraction

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

of the information in an entity e. Probabilities are document frequencies over the whole corpus,
and e and t co-occur in any document that contains both, regardless of distance. Only built-in
Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from dishlake.functions.arrays import prefix_scan
from dishlake.functions.evaluation import let
from dishlake.llm.corpus import DOC_KEY, join_results, select_key_and_text, stage
from dishlake.llm.spans import Detector, find_matches, placeholder, replace_spans, span
from dishlake.operators.joins import skew_join
from dishlake.sources.scratch import materialize_job_result

GENERALISED, REDACTED = "generalised", "redacted"
# A term is generalised by truncating it to this many characters and appending an ellipsis.
STEM_LENGTH = 2

_TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(_extract_digits(match)), ""), to_luhn_value)
    passes_luhn = aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(match)).between(12, 19), passes_luhn).otherwise(
        False
    )


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# in time and avoid deep recursion on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        literal="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        literal="+",
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Defines which entities to protect and the maximum disclosure allowed for a term.

    A term only counts as disclosing an entity if they co-occur in at least ``min_texts`` distinct
    texts, since a single co-occurrence is not evidence of an association.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 2


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans_column: str = "spans",
) -> DataFrame:
    """Sanitise each row's ``text`` and add the ``spans`` of the input that were replaced.

    Entities are replaced with a placeholder such as ``[EMAIL]``. A term that exceeds the disclosure
    threshold for an entity in the same document is truncated to its stem throughout that document,
    or replaced with ``[REDACTED]`` if the stem also exceeds it. Documents without entities are
    unchanged.

    Null text stays null. Ids may be null or duplicated, and every row counts in the statistics.
    Other columns pass through, except that an existing ``spans_column`` is overwritten.
    """

    def get_replacement(kind: Column, original: Column) -> Column:
        return when(kind == GENERALISED, _stem(original)).otherwise(
            placeholder(kind, original)
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "text": replace_spans(col("text"), spans, get_replacement),
            spans_column: spans,
        }

    spans = materialize_job_result(
        docs.sparkSession,
        lambda: _find_redaction_spans(select_key_and_text(docs), policy),
        "spans",
    )
    return join_results(docs, spans, build_output_columns)


def _stem(term: Column) -> Column:
    return concat(left(term, lit(STEM_LENGTH)), lit("…"))


def _extract_terms_and_stems(text: Column) -> Column:
    """Return the distinct lowercased terms of a text, followed by their distinct stems."""

    def append_stems(distinct_terms: Column) -> Column:
        return concat(distinct_terms, array_distinct(transform(distinct_terms, _stem)))

    terms = transform(
        array_distinct(_TERM_DETECTOR.matched_texts(text)), lambda term: lower(term)
    )
    return let(array_distinct(terms), append_stems)


def _find_redaction_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    entity_docs = stage(_with_entity_mentions(docs, policy.detectors), "marked")
    texts = entity_docs.groupBy("text_hash", "text").agg(
        F.sum("copies").alias("copies")
    )
    frequent_entities = stage(
        _find_frequent_entities(entity_docs, policy.min_texts), "named"
    )
    risky_terms = _find_risky_terms(
        docs,
        texts.join(frequent_entities, "text_hash", "left_semi"),
        frequent_entities,
        policy,
    )
    risky_terms = stage(risky_terms, "risky")

    terms = _extract_terms(texts.join(risky_terms, "text_hash", "left_semi")).join(
        risky_terms, ["text_hash", "term"]
    )
    term_span = span(col("start"), lit(len(policy.detectors)), col("end"), col("kind"))
    term_spans = stage(
        terms.groupBy("text_hash").agg(collect_list(term_span).alias("terms")), "placed"
    )
    joined = skew_join(
        entity_docs.select(*DOC_KEY, "mentions"),
        term_spans,
        "text_hash",
        "left",
        spread_by="doc_id",
    )
    entity_spans = transform("mentions", lambda mention: mention.dropFields("entity"))
    ordered = sort_array(concat(entity_spans, coalesce("terms", array())))
    return joined.select(*DOC_KEY, let(ordered, _drop_terms_in_entities).alias("spans"))


def _drop_terms_in_entities(ordered: Column) -> Column:
    """Drop term spans that overlap an entity from a sorted array of spans.

    Terms never overlap each other, so a term that overlaps any span must be part of an entity.
    """

    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(current: Column, i: Column) -> Column:
            next_start = coalesce(get(ordered, i + 1).start, current.end)
            is_disjoint = (get(running_max_ends, i) <= current.start) & (
                current.end <= next_start
            )
            return is_disjoint | ~current.kind.isin(GENERALISED, REDACTED)

        return F.filter(ordered, should_keep)

    return let(prefix_scan(ordered.end, lambda a, b: greatest(a, b)), filter_spans)


def _with_entity_mentions(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return distinct documents containing an entity, with ``mentions`` and a ``copies`` count."""

    def find_mentions(rank: int, detector: Detector) -> Column:
        def to_mention(match: Column) -> Column:
            normalised = lower(regexp_replace(match.value, "[ ()-]", ""))
            mention_span = span(match.start, lit(rank), match.end, lit(detector.kind))
            return mention_span.withField(
                "entity", xxhash64(lit(detector.kind), normalised)
            )

        return transform(find_matches(col("text"), detector), to_mention)

    def has_match(detector: Detector) -> Column:
        return exists(detector.matched_texts(col("text")), detector.accepts)

    entity_docs = docs.where(greatest(lit(False), *map(has_match, detectors)))
    distinct_docs = entity_docs.groupBy(*DOC_KEY, "text").agg(
        count("*").alias("copies")
    )
    return distinct_docs.withColumn(
        "mentions", concat(*(find_mentions(*pair) for pair in enumerate(detectors)))
    )


def _extract_terms(texts: DataFrame) -> DataFrame:
    matches = texts.select(
        "text_hash", inline(find_matches(col("text"), _TERM_DETECTOR))
    )
    return matches.select("text_hash", "start", "end", lower("value").alias("term"))


def _find_frequent_entities(entity_docs: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per text and ``entity``, for entities in at least ``min_texts`` texts.

    ``n_entity`` is the entity's document count. Entities that occur in exactly the same texts are
    disclosed by the same terms, so only one representative is kept. A long list of addresses
    therefore produces no more entity-term pairs than a single address.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    text_entities = entity_docs.select("text_hash", "copies", entity).groupBy(
        "text_hash", "entity"
    )
    text_entities = stage(
        text_entities.agg(F.sum("copies").alias("copies")), "entities"
    )
    frequent_entities = (
        text_entities.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            count("*").alias("texts"),
            bit_xor("text_hash").alias("texts_hash"),
        )
        .where(col("texts") >= min_texts)
        .groupBy("texts_hash", "texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    joined = skew_join(
        text_entities, frequent_entities, "entity", spread_by="text_hash"
    )
    return joined.select("text_hash", "entity", "n_entity")


def _find_frequent_forms(
    docs: DataFrame, texts: DataFrame, min_texts: int
) -> DataFrame:
    """Return one row per text and ``form`` (term or stem) found in at least ``min_texts`` texts.

    ``n_form`` is the form's document count over all ``docs``, and ``n_held`` over ``texts`` only.
    """
    form = explode(_extract_terms_and_stems(col("text"))).alias("form")
    text_forms = stage(texts.select("text_hash", "copies", form), "held")
    text_forms = text_forms.withColumn("form_hash", xxhash64("form"))
    frequent_forms = (
        text_forms.groupBy("form_hash")
        .agg(F.sum("copies").alias("n_held"), count("*").alias("texts"))
        .where(col("texts") >= min_texts)
        .drop("texts")
    )
    corpus_forms = docs.select(form).groupBy(xxhash64("form").alias("form_hash"))
    form_counts = stage(
        frequent_forms.join(corpus_forms.agg(count("*").alias("n_form")), "form_hash"),
        "forms",
    )
    return skew_join(text_forms, form_counts, "form_hash", spread_by="text_hash").drop(
        "form_hash"
    )


def _find_risky_terms(
    docs: DataFrame, texts: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's disclosing terms, with ``kind`` set to generalised or redacted."""
    information_content = log(docs.count() / col("n_entity"))

    def exceeds_threshold(n_both: Column) -> Column:
        pmi = information_content + log(n_both / col("n_form"))
        return try_divide(pmi, information_content) > policy.max_disclosure

    # Before counting, prune pairs that stay within the threshold even at maximum co-occurrence.
    forms = _find_frequent_forms(docs, texts, policy.min_texts)
    pairs = forms.join(entities, "text_hash").where(
        exceeds_threshold(least("n_entity", "n_held"))
    )
    pairs = stage(pairs.drop("n_held"), "pairs")
    disclosing_pairs = (
        pairs.groupBy("entity", "form", "n_entity", "n_form")
        .agg(F.sum("copies").alias("n_both"), count("*").alias("texts"))
        .where((col("texts") >= policy.min_texts) & exceeds_threshold(col("n_both")))
    )
    disclosing_pairs = stage(disclosing_pairs.select("entity", "form"), "disclosing")

    terms = pairs.withColumn("stem", _stem(col("form"))).where(
        ~col("form").endswith("…")
    )
    risky_terms = skew_join(
        terms, disclosing_pairs, ["entity", "form"], spread_by="text_hash"
    )
    stems = disclosing_pairs.selectExpr(
        "entity", "form AS stem", "true AS stem_discloses"
    )
    flagged_terms = skew_join(
        risky_terms, stems, ["entity", "stem"], "left", spread_by="text_hash"
    )
    needs_redaction = col("stem_discloses").isNotNull() | (
        length("form") <= STEM_LENGTH
    )
    kind = when(bool_or(needs_redaction), REDACTED).otherwise(GENERALISED)
    return flagged_terms.groupBy("text_hash", col("form").alias("term")).agg(
        kind.alias("kind")
    )
