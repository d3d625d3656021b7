"""Persist fitted models and evaluation metrics as single-row Parquet tables."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pulsemend.models.moments import array_literal
from pulsemend.operators.shaping import single_row_df
from pulsemend.sources.files import write_table

log = logging.getLogger(__name__)


def save_arrays(spark: SparkSession, path: str, **parameters: np.ndarray) -> None:
    """Write each parameter as an array column to ``path``, which must not already exist."""
    columns = [array_literal(values).alias(name) for name, values in parameters.items()]
    single_row_df(spark).select(*columns).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the parameters written by ``save_arrays``."""
    parameters = spark.read.parquet(path).first().asDict()
    return {name: np.array(values, dtype=float) for name, values in parameters.items()}


def report_evaluation(metrics: DataFrame, path: str) -> None:
    """Write and log a model's evaluation metrics on held-out data."""
    log.info(
        "held-out evaluation in %s: %s",
        path,
        write_table(metrics, path).first().asDict(),
    )
