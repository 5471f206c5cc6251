"""Text formats accepted on load for each field type.

A cast alone is too lenient: it trims whitespace, parses ``yes`` as true and accepts ``2024-1-1``
as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from dishlake.functions.json_text import is_json
from dishlake.schema import SPARK_TYPES, FieldType

SECONDS_PER_DAY = 86_400

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    FieldType.BIGINT: _INTEGER_PATTERN,
    FieldType.INT: _INTEGER_PATTERN,
    FieldType.SECOND_OF_DAY: _INTEGER_PATTERN,
    FieldType.RATING: rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
    FieldType.BOOLEAN: "true|false",
    FieldType.TIMESTAMP: rf"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?",
}
RESTRICTED_KINDS = (*_PATTERNS, FieldType.JSON)


def parse_value(text: Column, field_type: FieldType) -> Column:
    """Parse text as ``field_type``. Returns null if it is malformed or out of range."""
    if field_type == FieldType.TEXT:
        return text
    if field_type == FieldType.JSON:
        return when(is_json(text), text)
    value = text.try_cast(SPARK_TYPES[field_type])
    is_valid = text.rlike(rf"\A(?:{_PATTERNS[field_type]})\z")
    if field_type == FieldType.SECOND_OF_DAY:
        is_valid &= value.between(0, SECONDS_PER_DAY)
    return when(is_valid, value)
