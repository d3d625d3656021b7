"""Test data builders and result comparison helpers. All readings are synthetic."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemend.schema import EXPORT_COLUMNS
from pulsemend.sources.tables import TABLE_SCHEMAS, table_path

DAY = date(2024, 2, 12)
MIDNIGHT = datetime(2024, 2, 12)

RECORD = {
    "id": "ann",
    "temperature": "-1.5",
    "date": "2024-02-12",
    "hour": "7.0",
    "calories": "80.5",
    "distance": "100.0",
    "bpm": "70.0",
    "steps": "134.0",
    "age": "<30",
    "gender": "FEMALE",
    "bmi": "21.0",
}
HEADER = ",".join(["", *list(EXPORT_COLUMNS)[1:]])
LINE = "0,ann,2024-02-12,7.0,-1.5,,80.5,100.0,,70.0,,134.0,,,,False,,<30,FEMALE,21.0"


def at(hours: float) -> datetime:
    """Return ``MIDNIGHT`` offset by the given number of hours."""
    return MIDNIGHT + timedelta(hours=hours)


def reading(hours: float = 7, **fields) -> dict:
    """Build a complete, typed reading with an event time ``hours`` after ``MIDNIGHT``."""
    event_time = at(hours)
    return {
        "batch_id": 0,
        "received_at": at(hours + 1),
        "stored_at": at(hours + 1),
        **RECORD,
        **{
            name: float(RECORD[name])
            for name in ("temperature", "calories", "distance", "bpm")
        },
        "steps": 134,
        "date": event_time.date(),
        "hour": float(event_time.hour),
        "time": event_time,
        **fields,
    }


def message(value: object, **fields) -> dict:
    """Build a message, serializing ``value`` as JSON unless it is bytes, a string or None."""
    if not isinstance(value, (bytes, str, type(None))):
        value = json.dumps(value)
    payload = value.encode() if isinstance(value, str) else value
    return {
        "topic": "vitals",
        "partition_no": 0,
        "sent_at": at(8),
        "value": payload,
        **fields,
    }


def make_arrow_table(
    table_or_ddl: str, rows: Iterable[Mapping], start_id: int = 0
) -> pa.Table:
    """Build an Arrow table with a named table's schema or a DDL schema, generating missing IDs."""
    id_columns = (
        "message_id",
        "offset_no",
        "range_id",
        "record_id",
        "reading_id",
        "row_index",
    )
    rows_with_ids = [
        {**dict.fromkeys((*id_columns, "line_id"), i), "doc_id": f"{i:06d}", **row}
        for i, row in enumerate(rows, start_id)
    ]
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_or_ddl, rows),
        TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def values(
    rows: DataFrame, *columns: str, order: str | Sequence[str] | None = None
) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``order`` or those columns."""
    columns = columns or tuple(rows.columns)
    collected = rows.orderBy(order or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert column names, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error cannot reorder them."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            "" if value is None else f"{value * math.pi + 0.0:.6e}"
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
