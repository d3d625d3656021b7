"""Recovery of complete records from messages that were truncated in transit."""

from __future__ import annotations

import json
import re
import sys
from contextlib import suppress
from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.operators.messages import with_records
from pulsemend.operators.shaping import with_columns_no_pushdown

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
# Any truncation can be completed with one suffix from each tuple: first for the UTF-8 character,
# then for the JSON token, then for the object member or array element.
_UTF8_COMPLETIONS = (
    b"",
    b"\x80",
    b"\x80\x80",
    b"\xa0\x80",
    b"\x80\x80\x80",
    b"\x90\x80\x80",
)
_JSON_LITERALS = ("true", "false", "null", "NaN", "Infinity")
_TOKEN_COMPLETIONS = (
    "",
    '"',
    "0",
    'n"',
    '0000"',
    *(literal[i:] for literal in _JSON_LITERALS for i in range(1, len(literal))),
)
_MEMBER_COMPLETIONS = ("", ":0", '"":0', "null")


def salvage(messages: DataFrame) -> DataFrame:
    """Return the truncated messages that contain complete records, trimming ``value`` after the last.

    A message is truncated if it cannot be decoded but appending bytes would make it a decodable
    array. Only messages that fail to decode in the JVM are passed to the Python UDF.
    """

    @F.arrow_udf("binary")
    def trim_to_complete_records(values: pa.Array) -> pa.Array:
        return pa.array(map(complete_records, values.to_pylist()), pa.binary())

    malformed = with_records(messages.dropna(subset="value")).filter(
        F.isnull("records")
    )
    recovered = with_columns_no_pushdown(
        malformed.drop("records"), {"value": trim_to_complete_records("value")}
    )
    return with_records(recovered).filter(F.isnotnull("records")).drop("records")


def complete_records(value: bytes) -> bytes | None:
    """Trim a truncated JSON array after its last complete object and close the array.

    Returns ``None`` if ``value`` is not a truncated array or has no complete object.
    """
    text = _decode_truncated_utf8(value)
    bracket_stack, record_end = [], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            bracket_stack.append("]" if token[0] == "[" else "}")
        elif token[0] in "]}":
            if len(bracket_stack) < 2:
                return None
            if bracket_stack.pop() == "}" and bracket_stack == ["]"]:
                record_end = token.end()
    head = f"{text[:record_end]}]"
    tail = f"[{{}}{text[record_end:]}"
    closing_brackets = "".join(reversed(bracket_stack))
    suffixes = (
        token + member + closing_brackets
        for token, member in product(_TOKEN_COMPLETIONS, _MEMBER_COMPLETIONS)
    )
    if (
        record_end
        and _is_decodable(head)
        and any(_is_decodable(tail + suffix) for suffix in suffixes)
    ):
        return head.encode()
    return None


def _decode_truncated_utf8(value: bytes) -> str:
    for suffix in _UTF8_COMPLETIONS:
        with suppress(UnicodeDecodeError):
            return (value + suffix).decode()
    return ""


def _is_decodable(json_array: str) -> bool:
    with suppress(ValueError, RecursionError):
        return all(
            element is None or isinstance(element, dict)
            for element in json.loads(json_array)
        )
    return False
