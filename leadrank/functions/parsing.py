"""Strict parsers for text from external systems. Malformed input yields null, never an error.

Spark's built-in casts trim whitespace and accept formats such as ``0.5f`` or a year alone, so
each parser validates the format before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
ISO_ZONE_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Match the next numeric value, resuming after the last match and skipping strings and punctuation.
NEXT_JSON_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({JSON_NUMBER})(?=\s*+[,\]}}])'
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. NaN and infinity literals yield null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and zone offset (default UTC)."""
    with_offset = F.when(
        text.rlike(rf"^{ISO_DATE}{ISO_TIME}{ISO_ZONE_OFFSET}\z"), text
    ).when(text.rlike(rf"^{ISO_DATE}{ISO_TIME}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of strings; null unless given exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the text is parsed inside an array,
    between two sentinels. The sentinels hold the text's digest, which the text itself cannot
    contain, so both stay in position only if the text neither adds an element nor closes the
    array. Numbers are quoted first, as the parser would normalize ``1.10`` to ``1.1``.
    """
    digest = F.md5(text)
    with_quoted_numbers = F.regexp_replace(text, NEXT_JSON_NUMBER, '$1"$2"')
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        F.concat_ws(",", sentinel, with_quoted_numbers, sentinel),
        F.lit("]}"),
    )
    item_schema = ", ".join(f"{field}: string" for field in (*fields, "_seal"))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{item_schema}>>, corrupt string",
        STRICT_JSON_OPTIONS,
    )

    def extract_payload(envelope: Column) -> Column:
        first, payload, last = (F.get(envelope["items"], index) for index in range(3))
        is_valid = (
            (first["_seal"] == digest)
            & (last["_seal"] == digest)
            & envelope["corrupt"].isNull()
        )
        return F.when(is_valid, payload)

    # Bind the parsed value to a lambda variable via a one-element array so it is evaluated once.
    return F.transform(F.array(parsed), extract_payload)[0]


def get_json_scalar(text: Column, parsed: Column, field: str) -> Column:
    """Return a field of a ``parse_json_object`` result, or null if it is an object or array.

    Nested values are represented as JSON strings. Only values that look like nested JSON are
    parsed a second time, to distinguish them from strings that start with a bracket.
    """
    value = parsed[field]
    value_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    )
    return F.when(~value.substr(1, 1).isin("{", "[") | (value_type == "STRING"), value)
