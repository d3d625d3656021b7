"""Helpers for adding columns to a DataFrame without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulsemend.functions.values import column_named
from pulsemend.operators.groups import GroupStatsLookup

ROW_COLUMN = "row"

_SLICE_LENGTH = 2 * 1024 * 1024
_SLICE_ROWS = 2048


def id_column(name: str) -> Column:
    """Cast the named column to a 64-bit integer."""
    return column_named(name).cast("bigint")


def text_column(name: str) -> Column:
    """Convert the named column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column_named(name).cast("string"), F.lit("")))


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in the ``ROW_COLUMN`` struct and add ``working_columns`` beside it."""
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return rows.select(F.struct("*").alias(ROW_COLUMN), *aliased_columns)


def unpack_columns(packed_df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Restore the packed columns and add ``outputs``, replacing columns of the same name."""
    temp_name = _unused_column_name(packed_df.schema[ROW_COLUMN].dataType.names)
    output_struct = F.struct(*[column.alias(name) for name, column in outputs.items()])
    return _flatten_struct(
        packed_df.select(f"{ROW_COLUMN}.*", output_struct.alias(temp_name)), temp_name
    )


def pack_and_join(
    rows: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Pack ``rows`` with ``pack_columns`` and left join ``lookup_df`` on ``join_keys``.

    The join keys should identify a document. The join is null-safe, and unmatched rows get nulls.
    The lookup table is broadcast if its measured size is small, to avoid shuffling the text.
    """
    return GroupStatsLookup(lookup_df, list(join_keys)).onto_even(
        pack_columns(rows, **join_keys)
    )


def add_computed_columns(
    rows: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], pa.Array | list],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying an Arrow UDF to ``input_column``, with no shuffle.

    ``compute`` receives about two million characters or elements per call, or a single larger
    value. It must return a struct array or a list with one tuple per value.
    """
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                result = compute(batch[row_slice])
                is_list = isinstance(result, list)
                yield (
                    pa.array(result, arrow_type) if is_list else result.cast(arrow_type)
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    temp_name = _unused_column_name(rows.columns)
    return _flatten_struct(
        rows.withColumn(temp_name, compute_udf.asNondeterministic()(input_column)),
        temp_name,
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that chunk a string or list array by total length and row count."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        max_offset = (end_offsets[start - 1] if start else 0) + _SLICE_LENGTH
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right"),
                start + 1,
                start + _SLICE_ROWS,
            )
        )
        yield slice(start, stop)
        start = stop


def _flatten_struct(rows: DataFrame, struct_name: str) -> DataFrame:
    fields = {
        name: F.col(struct_name)[name]
        for name in rows.schema[struct_name].dataType.names
    }
    return rows.withColumns(fields).drop(struct_name)


def _unused_column_name(existing_names: list[str]) -> str:
    """Return a column name longer than every existing name, so it cannot collide."""
    return "_added".ljust(max(map(len, existing_names), default=0) + 1, "_")
