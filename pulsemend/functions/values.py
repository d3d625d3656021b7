"""Lenient parsing of scalar values. Invalid input becomes null, with ANSI mode on or off."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from pulsemend.schema import MISSING_MARKERS

# Spark's casts also accept forms such as "1d", "0x1p3" and "2024-2", so validate the format first.
_DECIMAL_CHARACTERS = r"\A[0123456789.eE+ -]++\z"
_DIGITS = r"\A[+-]?+\d++\z"
_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"


def finite(number: Column | str) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    number = as_column(number).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(number), as_column(number))


def without_gaps(
    text: Column | str, spellings: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace exact matches of the missing-value markers in ``spellings`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*spellings), text) if spellings else text


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    text = as_column(text)
    number = F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    # Modulo infinity preserves finite numbers and turns an overflow into NaN. Unlike ``finite``,
    # it references the expression once, so the string is parsed only once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_count(text: Column | str) -> Column:
    """Apply ``parse_number`` and truncate toward zero, returning null on 32-bit overflow."""
    return parse_number(text).try_cast("int")


def parse_digits(text: Column | str) -> Column:
    """Parse a 64-bit integer from a string containing only digits and an optional sign."""
    text = as_column(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean from the exact strings ``True`` and ``False``."""
    text = as_column(text)
    return F.when(text.isin("True", "False"), text == "True")


def parse_day(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any time after a space or ``T``."""
    text = as_column(text)
    return F.when(text.rlike(_DAY), F.substring(text, 1, 10).try_cast("date"))


def floor_double(number: Column | str) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns an integer, turning NaN into 0."""
    number = as_column(number)
    return F.when(F.abs(number) < 2.0**52, F.floor(number).cast("double")).otherwise(
        number
    )


def clamp(number: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the number to the given bounds. Null stays null, and a null bound is ignored."""
    number = as_column(number)
    return F.when(number > upper, upper).when(number < lower, lower).otherwise(number)


def typed_literal(value: object, data_type: DataType) -> Column:
    """Convert a collected value to a typed literal.

    A ``timestamp_ntz`` value is passed as a string to avoid time zone conversion.
    """
    is_ntz = value is not None and isinstance(data_type, TimestampNTZType)
    return F.lit(str(value) if is_ntz else value).cast(data_type)


def total(terms: Iterable[Column]) -> Column:
    """Sum one or more expressions."""
    return reduce(add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. Conditions must not be null."""
    return total(condition.cast("int") for condition in conditions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Check whether all columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(or_, conditions)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Reference a column by its exact name, which in an export may contain dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote the name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
