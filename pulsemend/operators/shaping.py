"""Aggregation and reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate(
    rows: DataFrame, by: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Run ``groupBy(*by).agg(...)``, aliasing each aggregate to its keyword name."""
    return rows.groupBy(*by).agg(*alias_columns(aggregates))


def aggregate_per_measure(
    rows: DataFrame, by: Sequence[str], metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all measures in a single pass, then unpivot to one row per group and measure."""
    wide_exprs = {
        f"{measure}_{name}": expr
        for measure, measure_metrics in metrics.items()
        for name, expr in measure_metrics.items()
    }
    metric_names = list(next(iter(metrics.values())))
    return aggregate(rows, by, **wide_exprs).select(
        *by, unpivot_measures(list(metrics), metric_names)
    )


def unpivot_measures(measures: Sequence[str], metric_names: Sequence[str]) -> Column:
    """Build a generator that unpivots ``<measure>_<metric>`` columns to one row per ``measure``."""
    return stack(
        "measure",
        {m: {name: F.col(f"{m}_{name}") for name in metric_names} for m in measures},
    )


def latest(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each group's latest row by ``order_by``, plus any ``aggregates`` over the whole group.

    With map-side partial aggregation, a key with millions of duplicates shuffles one row per task.
    """
    value_columns = [name for name in rows.columns if name not in by]
    latest_expr = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    latest_rows = aggregate(rows, by, _winner=latest_expr, **aggregates)
    return latest_rows.select(*by, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def stack(key_column: str, cases: Mapping[str | int, Mapping[str, Column]]) -> Column:
    """Build a generator that emits one row per case: its key in ``key_column``, then its columns."""
    structs = [
        F.struct(F.lit(key).alias(key_column), *alias_columns(columns))
        for key, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append a null row, which aggregates ignore, so ``stack`` emits its cases on empty input."""
    return rows.unionByName(single_row_df(rows.sparkSession), allowMissingColumns=True)


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Apply ``withColumns`` for expensive expressions, blocking predicate pushdown on them.

    The optimizer inlines a projected expression into every filter that references it, which would
    parse each string several times. Generator output is not inlined.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed = rows.withColumns(dict(columns))
    generated = computed.select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )
    return generated.select(*computed.columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
