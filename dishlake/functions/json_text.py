"""Strict JSON parsing that preserves the raw text of values.

``from_json`` alone is too lenient for validation. It ignores trailing content after the first
value, returns partial results for malformed documents, and reformats numbers: ``1e2`` becomes
``100.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_extract_all,
    reverse,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dishlake.functions.arrays import index_range, joined_range, prefix_scan
from dishlake.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches a string literal, a structural character, or the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^"\[\]{}:,]++'
# Matches values that Spark may reformat. Most payloads have none.
_REFORMATTED_VALUE_PATTERN = r'"\s*:\s*(?:[\[{]|-0|-?\d+[.eE])'


def parse_object(text: Column, fields: str | None = None) -> Column:
    """Parse a JSON object as a struct with the DDL ``fields``, or as a string map if omitted.

    Returns null unless the text is exactly one JSON object matching that schema. The text is
    parsed inside an array, between two sentinels that hold its hash. It cannot contain its own
    hash, so finding exactly these three elements proves that the parser read one complete object
    and nothing else.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"frame":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        opening, value, closing = (get(parsed["frame"], index) for index in range(3))
        sentinels_match = (opening["_seal"] == digest) & (
            closing["_seal"] == opening["_seal"]
        )
        return when(
            parsed["error"].isNull() & (size(parsed["frame"]) == 3) & sentinels_match,
            value,
        )

    element_type = (
        f"struct<_seal string, {fields}>" if fields else "map<string, string>"
    )
    schema = f"frame array<{element_type}>, error string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    wrapper = parse_object(concat(lit('{"value":'), text, lit("}")))
    return size(wrapper).eqNullSafe(1)


def parse_object_members(text: Column, keep_quotes: bool = False) -> Column:
    """Parse a JSON object's members for ``get_member``; return null for any other input.

    Strings are decoded, JSON null becomes null, and all other values keep their raw JSON text.
    With ``keep_quotes``, strings also keep their raw text.
    """

    def select_value(decoded: Column, raw: Column) -> Column:
        use_decoded = decoded.isNull()
        if not keep_quotes:
            use_decoded |= raw.startswith('"')
        return when(use_decoded, decoded).otherwise(raw)

    def build_members(parsed: Column) -> Column:
        decoded = map_values(parsed)
        exact = zip_with(decoded, _extract_raw_values(text), select_value)
        texts = (
            exact
            if keep_quotes
            else when(text.rlike(_REFORMATTED_VALUE_PATTERN), exact).otherwise(decoded)
        )
        # Reverse the arrays so that lookups return the last occurrence of a duplicate key.
        names = reverse(map_keys(parsed)).alias("names")
        return when(parsed.isNotNull(), struct(names, reverse(texts).alias("texts")))

    return let(parse_object(text), build_members)


def _extract_raw_values(text: Column) -> Column:
    """Extract the raw text of each top-level value. The input must be a valid JSON object."""

    def extract_values(tokens: Column) -> Column:
        def find_separators(depths: Column) -> Column:
            return F.filter(
                index_range(size(tokens)),
                lambda i: (get(depths, i) == 1) & get(tokens, i).isin(":", ",", "}"),
            )

        def slice_values(positions: Column) -> Column:
            def get_value(i: Column) -> Column:
                raw = joined_range(
                    tokens, get(positions, 2 * i) + 1, get(positions, 2 * i + 1)
                )
                return btrim(raw, lit(" \t\r\n"))

            return transform(index_range(shiftright(size(positions), 1)), get_value)

        def depth_delta(token: Column) -> Column:
            return (
                when(token.isin("[", "{"), 1)
                .when(token.isin("]", "}"), -1)
                .otherwise(0)
            )

        depths = prefix_scan(
            transform(tokens, depth_delta), lambda depth, delta: depth + delta
        )
        return let(let(depths, find_separators), slice_values)

    return let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), extract_values)


def get_member(members: Column, name: str | Column) -> Column:
    """Return a member's text, or null if the member is missing or JSON null."""
    position = array_position(members["names"], lit(name)).cast("int")
    return get(members["texts"], position - 1)


def has_member(members: Column, name: str) -> Column:
    return array_contains(members["names"], name)
