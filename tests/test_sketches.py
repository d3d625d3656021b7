"""Test that published samples preserve the source rows and schema."""

import pytest

from pulsemend.jobs.store import publish_sample
from pulsemend.sources.tables import read_table
from tests.support import values


def test_publish_sample_preserves_rows_and_writes_column_types(
    spark, awkward_dir, tmp_path
):
    documents = read_table(spark, awkward_dir, "stored_readings")
    publish_sample(documents, str(tmp_path), size=20)
    sample = spark.read.parquet(str(tmp_path / "documents"))
    assert sample.count() == 20 and sample.subtract(documents).isEmpty()
    assert values(spark.read.parquet(str(tmp_path / "fields"))) == sorted(
        documents.dtypes
    )
