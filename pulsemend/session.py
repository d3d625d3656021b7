"""SparkSession setup, library configuration, and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
LARGE_GROUP_ROWS_CONF = "spark.pulsemend.largeGroupRows"
BROADCAST_BYTES_CONF = "spark.pulsemend.broadcastBytes"

_DEFAULT_LIMITS = {
    LARGE_GROUP_ROWS_CONF: 250_000,
    BROADCAST_BYTES_CONF: 32 * 1024 * 1024,
}

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("pulsemend").config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for ``LARGE_GROUP_ROWS_CONF`` or ``BROADCAST_BYTES_CONF``."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory, then, in local mode only, to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pulsemend-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/pulsemend/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the partitions of ``df`` to shared storage to survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back, so later passes can use column pruning."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
