"""Skew-aware group transforms and joins that work even when one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
)

from pulsemend.functions.values import typed_literal, total
from pulsemend.operators.shaping import aggregate
from pulsemend.session import (
    BROADCAST_BYTES_CONF,
    LARGE_GROUP_ROWS_CONF,
    reliable_checkpoint,
    limit,
)

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of large groups to isolate with a filter. Above it, all groups count as large.
_MAX_COLLECTED_GROUPS = 1024


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    large_saves_shuffle: bool = False,
    large_rereads: bool = False,
    even: Transform | None = None,
    crowded_rows: int | None = None,
) -> DataFrame:
    """Apply ``small`` to the groups that fit in one task and ``large`` to the others.

    The transforms must be equivalent. ``small`` may shuffle a group into one partition, as a window
    does, since its groups never exceed ``spark.pulsemend.largeGroupRows``. ``large`` must keep
    groups distributed and handle any size, as it receives all rows if there are too many large
    groups or ``keys`` is empty. With ``large_saves_shuffle`` it also receives all rows of a big
    table with few groups, unless none is large and ``even`` is provided to handle that case. With
    ``large_rereads``, isolated large groups are checkpointed so later passes avoid a full scan.
    Groups with more than ``crowded_rows`` rows also count as large, provided there are few of them.

    Group sizes are computed eagerly, in one pre-aggregated pass over the key columns.
    """
    if not keys:
        return large(df)
    group_key = _group_key_expr(df, keys)
    max_rows = limit(df.sparkSession, LARGE_GROUP_ROWS_CONF)
    sizes = aggregate(df, [group_key.alias("name")], size=F.count("*"))
    threshold = min(crowded_rows or max_rows, max_rows)
    # Produce one summary row for all small groups, which sorts first, and one per large group.
    large_key = F.when(F.col("size") > threshold, F.struct("name")).alias("group")
    summary_df = aggregate(
        sizes, [large_key], n_groups=F.count("*"), n_rows=F.sum("size")
    )
    summary_rows = summary_df.orderBy(F.isnotnull("group"), F.desc("n_rows")).take(
        _MAX_COLLECTED_GROUPS + 2
    )

    candidates = [row for row in summary_rows if row.group is not None]
    within_limit = len(candidates) <= _MAX_COLLECTED_GROUPS
    hot_keys = [
        row.group.name for row in candidates if within_limit or row.n_rows > max_rows
    ]
    n_groups, n_rows = (
        sum(row[name] for row in summary_rows) for name in ("n_groups", "n_rows")
    )
    if (
        large_saves_shuffle
        and n_groups <= _MAX_COLLECTED_GROUPS
        and n_rows > 4 * max_rows
    ):
        return even(df) if even and not hot_keys else large(df)
    if not hot_keys:
        return small(df)
    if len(hot_keys) == n_groups or len(hot_keys) > _MAX_COLLECTED_GROUPS:
        return large(df)
    is_large = group_key.isNotNull() & group_key.isin(
        [key for key in hot_keys if key is not None]
    )
    is_large = is_large | group_key.isNull() if None in hot_keys else is_large
    large_df = (
        reliable_checkpoint(df.filter(is_large))
        if large_rereads
        else df.filter(is_large)
    )
    return small(df.filter(~is_large)).unionByName(large(large_df))


class GroupStatsLookup:
    """Per-group statistics, computed once and joined to rows by group key.

    They are broadcast only if their measured size is within ``spark.pulsemend.broadcastBytes``.
    With no keys, the single row of statistics is added as literal columns.
    """

    def __init__(self, stats_df: DataFrame, keys: Sequence[str]) -> None:
        self._by = keys
        if keys:
            self._table = reliable_checkpoint(stats_df)
            self._is_small = _fits_broadcast(self._table)
        else:
            stats_row = stats_df.first()
            self._is_small = True
            self._constants = {
                field.name: typed_literal(
                    stats_row and stats_row[field.name], field.dataType
                )
                for field in stats_df.schema
            }

    def onto(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the statistics to a DataFrame that may have hot keys.

        If the statistics are too large to broadcast, only small groups use a shuffle join. The few
        statistics rows for large groups are selected and broadcast separately.
        """
        if self._is_small:
            return self.onto_even(df, how)

        def join_large_groups(large_df: DataFrame) -> DataFrame:
            hot_keys = large_df.select(*self._by).distinct()
            hot_key_stats = null_safe_join(self._table, hot_keys, self._by, "left_semi")
            return GroupStatsLookup(hot_key_stats, self._by).onto_even(large_df, how)

        return apply_by_group_size(
            df,
            self._by,
            lambda small_df: self.onto_even(small_df, how),
            join_large_groups,
        )

    def onto_even(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the statistics to a DataFrame known to have no hot keys, skipping the skew check."""
        if not self._by:
            return df.withColumns(self._constants)
        stats_df = (
            F.broadcast(_coalesce_to_cores(self._table))
            if self._is_small
            else self._table
        )
        return null_safe_join(df, stats_df, self._by, how)


def join_group_statistics(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group statistics to ``df`` using a ``GroupStatsLookup``."""
    return GroupStatsLookup(stats_df, keys).onto(df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and add a broadcast hint if it fits the session's limit."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _group_key_expr(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a single string or integer key as is, for Parquet pushdown; else hash the keys."""
    first_field, *other_fields = df.select(*keys).schema
    is_simple_key = not other_fields and isinstance(
        first_field.dataType, (StringType, IntegralType)
    )
    return F.col(keys[0]) if is_simple_key else F.xxhash64(*keys)


def _coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a materialised DataFrame to at most one partition per core."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = (
        _coalesce_to_cores(df)
        .agg(F.sum(total(map(_estimate_field_bytes, df.schema))))
        .first()[0]
        or 0
    )
    return size_bytes <= limit(df.sparkSession, BROADCAST_BYTES_CONF)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size per row: 8 fixed bytes plus any variable-length content."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = F.col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return F.lit(8)
    else:
        content = F.to_json(field.name)
    return F.coalesce(F.octet_length(content), F.lit(0)).cast("bigint") + 8
