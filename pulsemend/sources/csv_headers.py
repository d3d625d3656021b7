"""Read CSV exports whose schema is inferred from each file's own header.

Files may have different columns and column order. Columns are matched by name, and each gets the
narrowest type that fits its values across all files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.cells import split_csv_line
from pulsemend.functions.values import column_named
from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.shaping import aggregate, stack
from pulsemend.session import reliable_checkpoint, stage_to_parquet
from pulsemend.sources.csv_export import CELL_PARSERS, infer_types

# Distinct headers are collected to the driver to build the schema, so their number is capped.
MAX_HEADERS = 4096

_VALUE_TYPES = ("bigint", "double", "boolean", "string")


@dataclass(frozen=True)
class HeaderParseResult:
    """The lines of an export, validated against each file's header.

    Attributes:
        names: All column names, in order of first appearance.
        accepted: ``file_name``, ``line_id``, and a nullable string ``cell_<n>`` for the n-th name.
        rejected: ``file_name``, ``line_id``, ``line``, and a ``reason`` of ``malformed``,
            ``cell_count`` or ``malformed_header``. A malformed header rejects the whole file.
    """

    names: Sequence[str]
    accepted: DataFrame
    rejected: DataFrame

    def typed(self, declared_types: Mapping[str, str] | None = None) -> DataFrame:
        """Return the accepted lines with one column per name, in its declared or inferred type.

        All-null columns default to string. Spark column names are case-insensitive, so later
        duplicates get a suffix; every column keeps its original name in ``header`` metadata.
        """
        inferred_types = {}
        if self.names:
            types_df = infer_types(self.accepted.drop("file_name", "line_id"))
            inferred_types = dict(
                types_df.filter("n_filled > 0").select("pos", "inferred_type").collect()
            )
        columns, used_names = [], {"file_name", "line_id"}
        for pos, name in enumerate(self.names):
            dtype = (declared_types or {}).get(name) or inferred_types.get(
                pos, "string"
            )
            unique_name = next(
                n for n in _candidate_column_names(name) if n.lower() not in used_names
            )
            used_names.add(unique_name.lower())
            value = CELL_PARSERS[dtype](f"cell_{pos}")
            columns.append(value.alias(unique_name, metadata={"header": name}))
        return self.accepted.select("file_name", "line_id", *columns)


def read_by_header(lines: DataFrame) -> HeaderParseResult:
    """Parse and validate a DataFrame of ``file_name``, ``line_id`` and ``line`` in two passes.

    A file's header is its first non-empty line. Byte-order marks, empty lines and repeated headers
    are skipped. Lines are parsed within their partitions; only headers are shuffled.
    """
    line = F.col("line")
    without_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(
        line
    )
    lines = lines.select("file_name", "line_id", without_bom.alias("line")).filter(
        line != ""
    )
    first_lines_df = aggregate(lines, ["file_name"], header=F.min_by(line, "line_id"))
    headers_df = reliable_checkpoint(
        first_lines_df.withColumn("heads", split_csv_line("header"))
    )
    distinct_df = aggregate(
        headers_df.dropna(subset="heads"), ["heads"], file=F.min("file_name")
    )
    distinct_headers = [
        header for header, _ in distinct_df.orderBy("file").take(MAX_HEADERS + 1)
    ]
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(
            f"the files have over {MAX_HEADERS} different headers; do they have any?"
        )
    layouts = [column_names(header) for header in distinct_headers]
    names = list(dict.fromkeys(chain.from_iterable(layouts)))

    layout_index = (
        F.array_position(
            F.lit(distinct_headers).cast("array<array<string>>"), F.col("heads")
        )
        - 1
    )
    headers_df = headers_df.select(
        "file_name",
        "header",
        layout_index.cast("int").alias("layout"),
        F.size("heads").alias("width"),
    )
    reason = (
        F.when(F.isnull("layout"), "malformed_header")
        .when(F.isnull("cells"), "malformed")
        .when(F.size("cells") != F.col("width"), "cell_count")
    )
    validated_df = (
        join_group_statistics(lines, headers_df, ["file_name"])
        .filter(F.isnull("layout") | (line != F.col("header")))
        .withColumn("cells", split_csv_line(line))
        .withColumns({"reason": reason, "line": F.when(reason.isNotNull(), line)})
    )
    validated_df = stage_to_parquet(validated_df.drop("header", "width"), "cells")

    cells = []
    for pos, name in enumerate(names):
        pos_by_layout = F.lit(
            [layout.index(name) if name in layout else -1 for layout in layouts]
        )
        cell = F.get("cells", pos_by_layout[F.col("layout")])
        cells.append(CELL_PARSERS["string"](cell).alias(f"cell_{pos}"))
    return HeaderParseResult(
        names,
        validated_df.filter(F.isnull("reason")).select("file_name", "line_id", *cells),
        validated_df.filter(F.isnotnull("reason")).select(
            "file_name", "line_id", "line", "reason"
        ),
    )


def column_names(header_cells: Sequence[str]) -> list[str]:
    """Return unique column names, e.g. ``Unnamed: 3`` for a blank, ``a.1`` for a second ``a``."""
    names = []
    for pos, cell in enumerate(header_cells):
        names.append(
            next(
                n
                for n in _candidate_column_names(cell or f"Unnamed: {pos}")
                if n not in names
            )
        )
    return names


def unpivot_non_null_cells(typed_df: DataFrame) -> DataFrame:
    """Unpivot non-null ``typed`` cells to ``line_id``, ``column_name`` and ``<type>_value``."""
    null_columns = {f"{dtype}_value": F.lit(None).cast(dtype) for dtype in _VALUE_TYPES}
    values_by_header = {
        field.metadata["header"]: null_columns
        | {f"{field.dataType.simpleString()}_value": column_named(field.name)}
        for field in typed_df.schema
        if "header" in field.metadata
    }
    unpivoted_df = typed_df.select(
        "line_id", stack("column_name", values_by_header or {"": null_columns})
    )
    return unpivoted_df.dropna(how="all", subset=list(null_columns))


def _candidate_column_names(name: str) -> Iterable[str]:
    return chain([name], (f"{name}.{suffix}" for suffix in count(1)))
