"""Strict CSV line parsing: comma delimiters, optional double quotes, inner quotes doubled."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemend.functions.values import as_column, quote_identifier

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# If unset, charToEscapeQuoteEscaping is NUL, which would be dropped from quoted fields. A newline
# is safe because it cannot occur within a line.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\n"}


def is_valid_csv_line(line: Column | str, n_fields: int) -> Column:
    """Check whether the line has exactly ``n_fields`` well-formed fields.

    Spark's CSV reader silently repairs stray and unclosed quotes, so it cannot validate this.
    """
    line = as_column(line)
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), is_well_formed).otherwise(
        n_commas == n_fields - 1
    )


def parse_csv_line(line: Column | str, field_names: Iterable[str]) -> Column:
    """Parse a well-formed line into a struct of unquoted strings. Backslashes are literal."""
    return F.from_csv(
        line,
        ", ".join(f"{quote_identifier(name)} string" for name in field_names),
        _CSV_OPTIONS,
    )


def split_csv_line(line: Column | str) -> Column:
    """Split a line into a variable-length array of unquoted fields, or null if it is malformed."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )
