"""Strict decoding and encoding of JSON message payloads.

A payload is decodable if it is one complete JSON array of objects and nulls, or a single object;
unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are allowed. Decoding takes two steps: put the
result of ``parse_readings`` or ``parse_entries`` in a column, then apply ``extract_records`` to it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemend.functions.values import any_of, as_column, finite
from pulsemend.schema import FIELDS, MEASURES, TEXT_FIELDS, WIRE_RECORD_SCHEMA

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_COLON = r"\s*+:\s*+"
_NUMBER = r"-?+(?:(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|Infinity)"
# Sentinels appended to a payload. They are random so that producers cannot forge them.
_AFTER_ARRAY = secrets.token_hex(12)
_AFTER_OBJECT = secrets.token_hex(12)
_NON_STRING_START = r"[-\dI\[{]"
# In a text field, a value nested deeper than this loses its whitespace and number formatting.
_MAX_NESTING = 32


def decode_payload(value: Column | str) -> Column:
    """Decode the payload to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(as_column(value).cast("string"))


def parse_readings(payload: Column | str) -> Column:
    """Parse each record into a struct of the eleven fields, all as strings.

    Spark would reformat a number, array or object in ``id``, ``date`` or a label. In the few
    messages that may contain such a value, it is quoted first.
    """
    payload = as_column(payload)
    # Five regexes with a literal key each are several times faster than one with an alternation.
    has_non_string_value = any_of(
        payload.rlike(f'"{name}"{_COLON}{_NON_STRING_START}') for name in TEXT_FIELDS
    )
    has_escaped_letter = payload.contains("\\u006") | payload.contains("\\u007")
    body = F.when(
        has_non_string_value | has_escaped_letter, _quote_text_fields(payload)
    ).otherwise(payload)
    return _parse_with_sentinel(payload, body, f"struct<{WIRE_RECORD_SCHEMA}>")


def parse_entries(payload: Column | str) -> Column:
    """Parse each record into a map of all its keys, including duplicates.

    Read the entries with ``entry_key`` and ``entry_type``. Every JSON string is prefixed with a
    space, which distinguishes ``"7"`` from ``7`` once both are parsed as strings.
    """
    payload = as_column(payload)
    # A space after a closing quote is harmless, so only escaped quotes need the slower regex.
    prefixed = F.when(
        payload.contains('\\"'), F.regexp_replace(payload, _STRING, '" $1"')
    ).otherwise(F.replace(payload, F.lit('"'), F.lit('" ')))
    return _parse_with_sentinel(payload, prefixed, "map<string,string>")


def extract_records(parsed: Column | str) -> Column:
    """Return the array of records in a parsed payload, or null if it was not decodable."""
    parsed = as_column(parsed)
    records = F.get(parsed, 0)
    sentinel = F.get(F.get(parsed, 1), 0)["id"]
    is_single_object = (sentinel == _AFTER_OBJECT) & (F.size(records) == 1)
    is_complete = (sentinel == _AFTER_ARRAY) | is_single_object
    return F.when((F.size(parsed) == 2) & is_complete, records)


def entry_key(key: Column | str) -> Column:
    """Return the original key, without the leading space added by ``parse_entries``."""
    return F.substr(key, F.lit(2))


def entry_type(value: Column | str) -> Column:
    """Return the JSON type of a value from ``parse_entries``."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def encode_record() -> Column:
    """Serialise the row's eleven fields as strict JSON, with explicit nulls for missing values."""
    fields = [finite(name).alias(name) if name in MEASURES else name for name in FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_array(records: Column) -> Column:
    """Concatenate encoded records into one JSON array."""
    return F.concat(F.lit("["), F.array_join(records, ","), F.lit("]"))


def _quote_text_fields(payload: Column) -> Column:
    """Quote non-string values in each record's text fields, preserving their raw JSON.

    The payload is split into segments that each end in such a value. Nested values are skipped as
    a unit, so keys inside them are unchanged.
    """
    string_pattern = _STRING.replace("((", "(?:(")
    nested_pattern = "(?!)"
    for _ in range(_MAX_NESTING):
        nested_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{string_pattern}|{nested_pattern})*+[\]}}]'
        )
    name_patterns = [
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in TEXT_FIELDS
    ]
    key = f'"(?:{"|".join(name_patterns)})"{_COLON}(?={_NON_STRING_START})'
    skip_pattern = (
        f'(?:[^"]++|(?!{key}){string_pattern}(?:{_COLON}{nested_pattern})?+)*+'
    )
    segment_pattern = F.lit(
        rf"\G({skip_pattern}(?:{key}|(?s:.*+)))({_NUMBER}|{nested_pattern})?+"
    )

    def quote_value(prefix: Column, value: Column) -> Column:
        as_string = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        # Copy a nested value under an unused key so that the parser still validates its syntax.
        validation_entry = F.when(
            value.rlike(r"\A[\[{]"), F.concat(F.lit(',"":'), value)
        )
        return F.concat_ws("", prefix, F.when(value != "", as_string), validation_entry)

    prefixes, values = (
        F.regexp_extract_all(payload, segment_pattern, group) for group in (1, 2)
    )
    return F.array_join(F.zip_with(prefixes, values, quote_value), "")


def _parse_with_sentinel(payload: Column, body: Column, record_type: str) -> Column:
    """Parse ``body``, a rewritten form of ``payload``, as the first element of a pair of arrays.

    ``from_json`` stops at the end of the first value and ignores the rest. The sentinel in the
    second array is reached only if the payload has no trailing content.
    """
    is_object = ~payload.startswith("[") & payload.rlike(r"\A\s*+\{")
    wrapped_json = F.concat(
        F.when(is_object, "[[").otherwise("["),
        body,
        F.when(is_object, f'],[{{"id":"{_AFTER_OBJECT}"}}]]').otherwise(
            f',[{{"id":"{_AFTER_ARRAY}"}}]]'
        ),
    )
    strict_json = F.when(~_has_nonstandard_infinity(payload), wrapped_json)
    return F.from_json(strict_json, f"array<array<{record_type}>>", _JSON_OPTIONS)


def _has_nonstandard_infinity(payload: Column) -> Column:
    """Check for an unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark would accept."""
    is_candidate = payload.contains("INF") | payload.contains("+Infinity")
    return is_candidate & F.regexp_replace(payload, _STRING, "").rlike(
        r"INF|\+Infinity"
    )
