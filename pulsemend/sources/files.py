"""Write Parquet tables to any Hadoop file system.

These helpers never overwrite a whole table location. A new table must not exist yet, and an
existing table is only appended to or has individual partitions overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemend.functions.values import column_named
from pulsemend.operators.groups import broadcast_if_small, null_safe_join
from pulsemend.operators.shaping import single_row_df
from pulsemend.session import reliable_checkpoint

_PART = "part"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return bool(_filter_existing_paths(spark, [path]))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    return any(
        fs.isFile(hadoop_path)
        for _, fs, hadoop_path in _resolve_hadoop_paths(spark, [path])
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    ((_, fs, hadoop_path),) = _resolve_hadoop_paths(spark, [pattern])
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes, or 0 if it does not exist."""
    ((_, fs, hadoop_path),) = _resolve_hadoop_paths(spark, [path])
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it has not been written yet."""
    return _read_existing(spark, path, [path], schema, format)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Sequence[str],
) -> DataFrame:
    """Read the given top-level partitions without listing the files of the other partitions."""
    return _read_existing(
        spark, path, [f"{path}/{column}={value}" for value in values], schema
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back."""
    _partitioned_writer(rows, partition_by).parquet(path)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    *,
    clustered: bool = False,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Each file is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    Set ``clustered`` to skip the shuffle when the rows are already clustered by partition.
    """
    writer = _partitioned_writer(rows, partition_by, sort_by, clustered=clustered)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def truncate_partition(
    spark: SparkSession, path: str, schema: StructType, **key: object
) -> None:
    """Overwrite one partition with zero rows, which ``replace_partitions`` cannot do."""
    partition_path = "/".join(
        [path, *(f"{name}={value}" for name, value in key.items())]
    )
    _read_existing(spark, path, [], schema).drop(*key).write.mode("overwrite").parquet(
        partition_path
    )


def append_missing(
    rows: DataFrame, path: str, keys: Sequence[str], target_filter: Column | None = None
) -> None:
    """Append only the rows whose keys are not in the table, making reruns idempotent.

    ``target_filter`` limits the scan of existing rows to those that could match.
    """
    if exists(rows.sparkSession, path):
        existing_df = read_or_empty(rows.sparkSession, path, rows.schema)
        existing_df = (
            existing_df if target_filter is None else existing_df.filter(target_filter)
        )
        rows = null_safe_join(rows, existing_df.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(path)


def safe_directory_name(column: str) -> Column:
    """Return the column value if it is a valid name on every file system, otherwise its SHA-256."""
    is_safe = F.col(column).rlike(r"\A[\w.-]{1,200}\z")
    return F.when(is_safe, F.col(column)).otherwise(F.sha2(column, 256))


def day_partition(time_col: str) -> Column:
    """Return a daily ``KeyedTable`` partition value, or ``undated`` if ``time_col`` is null."""
    return F.coalesce(F.col(time_col).cast("date").cast("string"), F.lit("undated"))


def hour_partition(time_col: str) -> Column:
    """Like ``day_partition`` but hourly, for large tables where an hour fills many files."""
    return F.concat_ws("T", day_partition(time_col), F.hour(time_col))


def month_partition(time_col: str) -> Column:
    """Like ``day_partition`` but monthly, for small tables where a day would not fill a file."""
    return F.substring(day_partition(time_col), 1, len("yyyy-MM"))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A Parquet table that supports upserts by key, rewriting only the affected partitions.

    Spark commits the partitions only after every task has finished, so executor loss is safe.
    Plain Parquet has no transactions, so concurrent writers are not supported.

    Attributes:
        path: The table's root directory.
        keys: The key columns that identify the rows an update replaces.
        partition: A low-cardinality partition value (directory name) that never changes for a key.
        schema: The table's schema.
    """

    path: str
    keys: Sequence[str]
    partition: Column
    schema: StructType | str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table."""
        return read_or_empty(spark, self.path, self.schema)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read all existing rows in the partitions that ``rows`` map to."""
        spark = rows.sparkSession
        affected_partitions = (
            self._partitions_of(rows) if exists(spark, self.path) else []
        )
        return read_partitions(
            spark, self.path, self.schema, _PART, affected_partitions
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``. The table must not exist yet."""
        _partitioned_writer(self._placed(rows), [_PART]).parquet(self.path)

    def upsert(self, changes: DataFrame) -> None:
        """Insert ``changes``, replacing all existing rows that have a matching key."""
        if not exists(changes.sparkSession, self.path):
            self.create(changes)
            return
        changes = reliable_checkpoint(changes)
        keys_df = broadcast_if_small(changes.select(*self.keys))

        def replace_matching_rows(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            return null_safe_join(
                existing_df, keys_df, self.keys, "left_anti"
            ).unionByName(new_df)

        self.merge(changes, replace_matching_rows)

    def overwrite_partitions(
        self, rows: DataFrame, clustered_by: str | None = None
    ) -> None:
        """Overwrite the partitions that ``rows`` map to with those rows.

        To skip the shuffle for rows already clustered by a column holding the partition value,
        pass that column as ``clustered_by``.
        """
        output_df = self._placed(rows, clustered_by)
        replace_partitions(
            output_df, self.path, [_PART], clustered=clustered_by is not None
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        ``changes`` is evaluated twice, first only to find the affected partitions.
        """
        self._check_no_swap_was_cut_short(changes.sparkSession)
        self.overwrite_partitions(merge_fn(self.read_around(changes), changes))

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return [name for (name,) in rows.select(self.partition).distinct().collect()]

    def _check_no_swap_was_cut_short(self, spark: SparkSession) -> None:
        """Raise if a commit crashed between deleting a partition and moving in its replacement.

        Merging while the partition is missing would silently lose its rows.
        """
        for staged_path in glob_paths(spark, f"{self.path}/.spark-staging-*/{_PART}=*"):
            partition_dir = staged_path.rpartition("/")[2]
            if not exists(spark, f"{self.path}/{partition_dir}"):
                raise RuntimeError(
                    f"an update of {self.path} was cut short, and {partition_dir} is missing; "
                    f"its rows are in {staged_path}"
                )

    def _placed(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        partition = self.partition if column is None else F.col(column)
        return rows.select(*_as_struct(self.schema).names, partition.alias(_PART))


def _filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    return [
        path
        for path, fs, hadoop_path in _resolve_hadoop_paths(spark, paths)
        if fs.exists(hadoop_path)
    ]


def _resolve_hadoop_paths(spark: SparkSession, paths: Sequence[str]) -> Iterator[tuple]:
    """Yield each path with its Hadoop ``FileSystem`` and ``Path``, which PySpark does not wrap."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for path in paths:
        hadoop_path = path_class(path)
        yield path, hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def _read_existing(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType | str,
    format: str = "parquet",
) -> DataFrame:
    schema, existing_paths = _as_struct(schema), _filter_existing_paths(spark, paths)
    if existing_paths:
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.load(existing_paths, format).select(
            *map(column_named, schema.names)
        )
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return single_row_df(spark).select(*null_columns).limit(0)


def _partitioned_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    *,
    clustered: bool = False,
) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    clustered_df = rows if clustered else rows.hint("rebalance", *partition_by)
    return clustered_df.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
