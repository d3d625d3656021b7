"""Read history exports: CSV files with a header and no multiline cells."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.functions.cells import is_valid_csv_line, parse_csv_line
from pulsemend.functions.values import (
    column_named,
    parse_digits,
    parse_flag,
    parse_number,
    without_gaps,
)
from pulsemend.operators.shaping import (
    aggregate,
    with_columns_no_pushdown,
    alias_columns,
    stack,
    append_null_row,
)
from pulsemend.schema import EXPORT_COLUMNS, KEY_FIELDS
from pulsemend.sources.files import safe_directory_name

# Strings that represent a missing value in exports.
CSV_MISSING_MARKERS = ("", "NaN", "NA")

CELL_PARSERS = {
    "string": partial(without_gaps, spellings=CSV_MISSING_MARKERS),
    "double": parse_number,
    "bigint": parse_digits,
    "boolean": parse_flag,
}


@dataclass(frozen=True)
class CsvLayout:
    """The expected header line of every file and the column types, in file order."""

    header: str
    columns: Mapping[str, str]

    def is_header(self, line: Column) -> Column:
        """Detect headers by their first two cells, as concatenated exports repeat them mid-file."""
        prefix = ",".join(self.header.split(",")[:2])
        return line.startswith(f"{prefix},") | (line == self.header)


STANDARD_LAYOUT = CsvLayout(",".join(["", *list(EXPORT_COLUMNS)[1:]]), EXPORT_COLUMNS)


@dataclass(frozen=True)
class Export:
    """A CSV file or a directory of CSV files.

    If ``layout`` is None, each file is parsed using its own header. If ``line_end`` is None, any
    standard line separator is accepted.
    """

    path: str
    layout: CsvLayout | None = STANDARD_LAYOUT
    line_end: str | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name`` and ``line`` for every line of the files, including headers.

        If ``layout`` is None, also add a ``line_id`` that sorts in file order, to locate headers.
        """
        text_df = spark.read.text(
            self.path, lineSep=self.line_end, recursiveFileLookup=True
        )
        columns = {"file_name": F.col("_metadata.file_path"), "line": F.col("value")}
        if self.layout is None:
            row_id = F.monotonically_increasing_id().alias("within")
            columns["line_id"] = F.struct("_metadata.file_block_start", row_id)
        return text_df.select(*alias_columns(columns))


def write_lines(lines: DataFrame, path: str) -> Export:
    """Write a DataFrame of ``file_name``, ``line_id`` and ``line`` back to text files.

    Each file becomes a directory of part files, so a large one is not bottlenecked on one task.
    """
    sanitized_df = lines.withColumn("file_name", safe_directory_name("file_name"))
    sorted_df = sanitized_df.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line"
    )
    sorted_df.write.partitionBy("file_name").text(path, lineSep="\n")
    return Export(path, line_end="\n")


def find_rejected_lines(
    lines: DataFrame, layout: CsvLayout = STANDARD_LAYOUT, any_header: bool = False
) -> DataFrame:
    """Return lines that violate the layout, with ``reason`` ``malformed`` or ``wrong_header``.

    With ``any_header``, a line that names all key fields is a header regardless of its prefix.
    """
    line = F.col("line")
    has_key_fields = line.rlike(
        r"\A" + "".join(rf'(?=(?:.*,)?"?{k}"?(?:,|$))' for k in KEY_FIELDS)
    )
    is_header = layout.is_header(line) | (
        F.lit(any_header) & line.contains("hour") & has_key_fields
    )
    header_error = F.when(line != layout.header, "wrong_header")
    line_error = F.when(
        (line != "") & ~is_valid_csv_line(line, len(layout.columns)), "malformed"
    )
    reason = F.when(is_header, header_error).otherwise(line_error)
    return lines.withColumn("reason", reason).filter(F.isnotnull("reason"))


def parse_typed_cells(
    lines: DataFrame, layout: CsvLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse each well-formed data line into a typed row. Missing or invalid values become null."""
    line = F.col("line")
    valid_df = lines.filter(
        ~layout.is_header(line) & is_valid_csv_line(line, len(layout.columns))
    )
    parsed_df = with_columns_no_pushdown(
        valid_df, {"cells": parse_csv_line(line, layout.columns)}
    )
    cells = F.col("cells")
    typed_cols = {
        name: CELL_PARSERS[dtype](cells[name]) for name, dtype in layout.columns.items()
    }
    return parsed_df.select(*alias_columns(typed_cols))


def parse_text_cells(
    lines: DataFrame, layout: CsvLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse lines like ``parse_typed_cells``, but keep every column as a string."""
    return parse_typed_cells(
        lines, CsvLayout(layout.header, dict.fromkeys(layout.columns, "string"))
    )


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer the narrowest type fitting all values of each string column, with supporting counts."""
    columns = {
        name: {"pos": F.lit(pos), "cell": column_named(name)}
        for pos, name in enumerate(cells.columns)
    }
    type_precedence = ("bigint", "double", "boolean")
    parsable_counts = {
        dtype: F.count(CELL_PARSERS[dtype]("cell")) for dtype in type_precedence
    }
    counts_df = aggregate(
        append_null_row(cells).select(stack("column_name", columns)),
        ["pos", "column_name"],
        n_filled=F.count("cell"),
        **parsable_counts,
    )
    inferred_type = F.when(F.col("n_filled") == 0, "empty")
    for dtype in parsable_counts:
        inferred_type = inferred_type.when(F.col(dtype) == F.col("n_filled"), dtype)
    return counts_df.select(
        "pos",
        "column_name",
        "n_filled",
        F.col("double").alias("n_numeric"),
        inferred_type.otherwise("string").alias("inferred_type"),
    )
