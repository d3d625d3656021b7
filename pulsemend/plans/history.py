"""Query plans for loading, preparing and replaying history exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemend.jobs import history as jobs
from pulsemend.operators import history
from pulsemend.operators.messages import decode
from pulsemend.operators.packing import pack_by_count
from pulsemend.schema import CLEAN_READING_SCHEMA, FIELDS, SLOT_MESSAGE_SCHEMA
from pulsemend.session import new_folder
from pulsemend.sources import csv_export
from pulsemend.sources.csv_headers import unpivot_non_null_cells
from pulsemend.sources.files import read_or_empty
from pulsemend.sources.sinks import BatchPartitionedTable
from pulsemend.sources.tables import read_table, table_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export with its declared schema, quarantining malformed lines."""
    export = _write_export_files(spark, data_dir)
    return jobs.load_export(spark, export, new_folder(spark, "quarantine"))


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both CSV exports using per-file headers and unpivot the typed, non-null values."""

    def convert_and_unpivot(table_name: str) -> DataFrame:
        source_path = table_path(data_dir, table_name)
        work_dir = new_folder(spark, "converted")
        converted = jobs.convert_export(
            spark, source_path, f"{work_dir}/table", f"{work_dir}/quarantine"
        )
        return unpivot_non_null_cells(converted).select(
            F.lit(table_name).alias("source_table"), "*"
        )

    return convert_and_unpivot("export_lines").union(
        convert_and_unpivot("mixed_export_lines")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each CSV column that fits all of its values."""
    lines = read_table(spark, data_dir, "export_lines")
    return csv_export.infer_types(csv_export.parse_text_cells(lines))


def publish_history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export as hourly JSON messages, then read back and decode their records."""
    export = _write_export_files(spark, data_dir)
    work_dir = new_folder(spark, "publication")
    jobs.publish_history(
        spark,
        export,
        f"{work_dir}/topic",
        f"{work_dir}/quarantine",
        strict_headers=False,
    )
    records = decode(
        read_or_empty(spark, f"{work_dir}/topic", SLOT_MESSAGE_SCHEMA), ["slot"]
    )
    return records.withColumn("hour", F.col("hour").cast("int")).drop("pos")


def history_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV export as messages through the streaming cleaner and return the output."""
    export = _write_export_files(spark, data_dir)
    work_dir = new_folder(spark, "replay")
    store = BatchPartitionedTable(f"{work_dir}/store")
    jobs.replay_history(spark, export, store, work_dir, strict_headers=False)
    return store.read(spark, CLEAN_READING_SCHEMA)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history without columns under 30% populated, and return a per-column report."""
    rows = read_table(spark, data_dir, "history_rows")
    return jobs.prune_columns(rows, new_folder(spark, "pruned"))


def missing_field_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by missing-field pattern and flag the patterns that pass validation."""
    return history.count_missing_patterns(read_table(spark, data_dir, "history_rows"))


def trim_lead_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history readings starting at the first hour in which any subject recorded calories."""
    rows = history.with_slot(read_table(spark, data_dir, "history_rows"))
    return history.select_reading_fields(
        history.trim_lead_in(rows), keep=["row_index", "slot"]
    )


def trim_lead_in_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's history from their first calorie reading, and count the trimmed rows."""
    rows = read_table(spark, data_dir, "history_rows")
    return jobs.trim_subject_leading_rows(rows, new_folder(spark, "trimmed"))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in chronological order and return each row's sequence number."""
    rows = read_table(spark, data_dir, "history_rows")
    sorted_rows = jobs.write_in_time_order(rows, new_folder(spark, "sorted"))
    return sorted_rows.select("row_index", "seq_no", "slot", "id")


def hour_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and subject counts per hourly slot of the history, and the gaps between slots."""
    return history.compute_slot_coverage(
        history.filter_valid_slots(read_table(spark, data_dir, "history_rows"))
    )


def pack_bounded_messages(
    spark: SparkSession, data_dir: str, max_records: int = 16
) -> DataFrame:
    """Serialize each hour of the history into JSON messages of at most ``max_records`` readings."""
    rows = read_table(spark, data_dir, "history_rows").select("row_index", *FIELDS)
    return pack_by_count(history.filter_valid_slots(rows), max_records)


def _write_export_files(spark: SparkSession, data_dir: str) -> csv_export.Export:
    """Reconstruct the export's CSV files from the ``export_lines`` table."""
    lines = read_table(spark, data_dir, "export_lines")
    return csv_export.write_lines(lines, new_folder(spark, "export"))
