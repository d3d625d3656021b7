"""Read Parquet files as a stream, to feed a backlog or an archive to the streaming jobs."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemend.session import new_folder, temporary_settings
from pulsemend.sources.files import is_file

# Approximate micro-batch input size per cluster core when processing a backlog.
_TRIGGER_BYTES_PER_CORE = 256 * 1024 * 1024
# Upper bound on the size of an empty Parquet file, which contains only a schema.
_EMPTY_FILE_BYTES = 64 * 1024
# These settings make file splits identical on every cluster.
_FIXED_SPLIT_SETTINGS = {
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.files.maxPartitionBytes": "128m",
}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_trigger: int | None = None,
    *,
    budgeted: bool = True,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a directory.

    Without ``files_per_trigger``, ``budgeted`` limits each micro-batch to 256 MiB per core. Jobs
    whose results depend on micro-batch boundaries must disable it, which reads all available data.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif budgeted:
        reader = reader.option("maxBytesPerTrigger", get_max_bytes_per_trigger(spark))
    # The file source treats a plain path as a directory, so use a glob to match a single file.
    if is_file(spark, path):
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return reader.parquet(path)


def stream_in_batches(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batches: int,
    *,
    budgeted: bool = True,
) -> DataFrame:
    """Stream a table in at least ``batches`` micro-batches, provided it has that many rows.

    Large tables produce more when ``budgeted`` is set. The file source cannot split a file across
    batches, so a table with fewer than ``batches`` non-empty files is first copied into more files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) >= batches:
        files_df = spark.read.format("binaryFile").load(path)
        size = F.col("length")
        n_large, n_bytes = files_df.agg(
            F.count_if(size > _EMPTY_FILE_BYTES), F.sum(size)
        ).first()
        small_files_df = df.filter(F.col("_metadata.file_size") <= _EMPTY_FILE_BYTES)
        n_non_empty = (
            n_large + small_files_df.select("_metadata.file_path").distinct().count()
        )
        if n_non_empty >= batches:
            required_batches = (
                math.ceil(n_bytes / get_max_bytes_per_trigger(spark)) if budgeted else 0
            )
            return stream_files(
                spark,
                path,
                schema,
                _chunk_size(n_non_empty, max(batches, required_batches)),
            )
    if not (n_rows := df.count()):
        return stream_files(spark, path, schema)
    staging_dir = new_folder(spark, "feed")
    with temporary_settings(spark, _FIXED_SPLIT_SETTINGS):
        df.write.option("maxRecordsPerFile", _chunk_size(n_rows, batches)).parquet(
            staging_dir
        )
    return stream_files(
        spark,
        staging_dir,
        schema,
        _chunk_size(count_files(spark, staging_dir, schema), batches),
    )


def count_files(spark: SparkSession, path: str, schema: StructType | str) -> int:
    """Return the number of data files in the directory."""
    return len(spark.read.schema(schema).parquet(path).inputFiles())


def split_into_ranges(rows: DataFrame, column: str, n_ranges: int) -> list[DataFrame]:
    """Split all rows into ``n_ranges`` consecutive ranges of a non-null integer column."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [rows] * n_ranges
    upper_bounds = [
        min_value + (max_value - min_value) * (i + 1) // n_ranges
        for i in range(n_ranges)
    ]
    value = F.col(column)
    remaining_dfs = [
        rows.filter((value > start) & (value <= end))
        for start, end in pairwise(upper_bounds)
    ]
    return [rows.filter(value <= upper_bounds[0]), *remaining_dfs]


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return this cluster's micro-batch byte limit, for jobs unaffected by batch boundaries."""
    return spark.sparkContext.defaultParallelism * _TRIGGER_BYTES_PER_CORE


def _chunk_size(n_items: int, parts: int) -> int:
    """Return a chunk size that splits ``n_items`` into the fewest chunks, at least ``parts``."""
    size = math.ceil(n_items / parts)
    return max(1, size if size * (parts - 1) < n_items else n_items // parts)
