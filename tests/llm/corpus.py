"""Synthetic text and tables for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 + 34",
    "\x00",
    "É 𠀀 \u00a0 İ ▁",
    "same",
    "same",
]

# Names of the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row id host tile component fingerprint identity ticket partition document size score KEPT "
    "shard copies ids secrets _added a.b`c"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS`` with the sentinel value "mine"."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def assert_colliding_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that outputs replace same-named inputs and other ``COLLIDING_COLUMNS`` are intact."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first()
    assert all(row[name] != "mine" for name in output_columns)
    assert all(
        row[name] == "mine"
        for name in COLLIDING_COLUMNS
        if name.lower() not in output_columns
    )


def collect_sorted(result: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows and sort them by ``key``, which must not contain nulls."""
    return sorted(result.collect(), key=lambda row: row[key])


def words(count: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
