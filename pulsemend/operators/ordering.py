"""Skew-tolerant window operations: row numbers, ranks, running totals and previous values.

A window sorts each group in a single task, which is only suitable for small groups. Large groups
are range-partitioned into consecutive blocks. Each block is processed independently, then joined
to a one-row summary of the preceding blocks. ``order_by`` must define a deterministic order within
each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsemend.operators.groups import (
    GroupStatsLookup,
    join_group_statistics,
    apply_by_group_size,
)
from pulsemend.operators.shaping import aggregate
from pulsemend.session import reliable_checkpoint

BLOCK_COLUMN = "_block"


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group.

    If ``by`` is empty, rows are numbered globally and the output partitions preserve that order.
    """

    def number_small_groups(subset_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return subset_df.withColumn(output_col, row_number.cast("bigint"))

    def number_large_groups(subset_df: DataFrame) -> DataFrame:
        sorted_df = _range_partition(subset_df, [*by, *order_by]).sortWithinPartitions(
            *by, *order_by
        )
        # These ids are consecutive within a partition, so no second shuffle is needed.
        blocks_df = reliable_checkpoint(
            sorted_df.withColumn(output_col, F.monotonically_increasing_id())
        )
        sizes_df = aggregate(
            blocks_df, [*by, BLOCK_COLUMN], size=F.count("*"), first=F.min(output_col)
        )
        n_preceding = F.coalesce(
            F.sum("size").over(_before(by, [BLOCK_COLUMN])), F.lit(0)
        )
        offsets_df = sizes_df.select(
            *by, BLOCK_COLUMN, (n_preceding + 1 - F.col("first")).alias("_shift")
        )
        if by:
            joined_df = GroupStatsLookup(offsets_df, [*by, BLOCK_COLUMN]).onto_even(
                blocks_df
            )
        else:
            # There is only one offset per partition, and a broadcast join preserves row order.
            joined_df = blocks_df.join(F.broadcast(offsets_df), BLOCK_COLUMN)
        return joined_df.withColumn(
            output_col, F.col(output_col) + F.col("_shift")
        ).drop(BLOCK_COLUMN, "_shift")

    return apply_by_group_size(df, by, number_small_groups, number_large_groups)


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the rank within each group. Ties share a rank, as in SQL ``RANK``."""

    def rank_small_groups(subset_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*by).orderBy(*order_by))
        return subset_df.withColumn(output_col, rank.cast("bigint"))

    def rank_large_groups(subset_df: DataFrame) -> DataFrame:
        keys = [*by, *order_by]
        tie_counts_df = reliable_checkpoint(
            aggregate(subset_df, keys, _tied=F.count("*"))
        )
        cumulative_df = with_running_totals(
            tie_counts_df, by, order_by, {"_reached": "_tied"}
        )
        ranks_df = cumulative_df.select(
            *keys, (F.col("_reached") - F.col("_tied") + 1).alias(output_col)
        )
        return join_group_statistics(subset_df, ranks_df, keys)

    return apply_by_group_size(df, by, rank_small_groups, rank_large_groups)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    source_cols: Mapping[str, str],
) -> DataFrame:
    """Add a running sum, including the current row, for each ``name: column`` in ``source_cols``."""

    def sum_over_window(subset_df: DataFrame, keys: Sequence[str] = by) -> DataFrame:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return subset_df.withColumns(
            {
                name: F.sum(source).over(running_window)
                for name, source in source_cols.items()
            }
        )

    def sum_over_blocks(subset_df: DataFrame) -> DataFrame:
        keys = [*by, BLOCK_COLUMN]
        blocks_df = with_ordered_blocks(subset_df, [*by, *order_by])
        carry_cols = {name: f"_carried_{name}" for name in source_cols}
        block_sums_df = aggregate(
            blocks_df,
            keys,
            **{carry_cols[name]: F.sum(source) for name, source in source_cols.items()},
        )
        carry_df = block_sums_df.withColumns(
            {
                c: F.coalesce(F.sum(c).over(_before(by, [BLOCK_COLUMN])), F.lit(0))
                for c in carry_cols.values()
            }
        )
        return (
            GroupStatsLookup(carry_df, keys)
            .onto_even(sum_over_window(repartition_by_block(blocks_df), keys))
            .withColumns(
                {name: F.col(name) + F.col(c) for name, c in carry_cols.items()}
            )
            .drop(BLOCK_COLUMN, *carry_cols.values())
        )

    return apply_by_group_size(df, by, sum_over_window, sum_over_blocks)


def with_previous_values(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    source_cols: Mapping[str, str],
    or_first: bool = False,
) -> DataFrame:
    """Add the last preceding non-null value for each ``name: column`` in ``source_cols``.

    If there is none, the result is null, or the group's first non-null value with ``or_first``.
    """

    def add_previous_columns(
        subset_df: DataFrame,
        keys: Sequence[str],
        sort_cols: Sequence[str],
        previous_cols: Mapping[str, str],
        fallback_cols: Mapping[str, str] | None,
    ) -> DataFrame:
        preceding_window = _before(keys, sort_cols)
        exprs = {
            name: F.last(source, ignorenulls=True).over(preceding_window)
            for name, source in previous_cols.items()
        }
        if fallback_cols:
            full_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            for name, source in fallback_cols.items():
                exprs[name] = F.coalesce(
                    exprs[name], F.first(source, ignorenulls=True).over(full_window)
                )
        return subset_df.withColumns(exprs)

    def scan_small_groups(subset_df: DataFrame) -> DataFrame:
        return add_previous_columns(
            subset_df, by, order_by, source_cols, source_cols if or_first else None
        )

    def scan_large_groups(subset_df: DataFrame) -> DataFrame:
        keys = [*by, BLOCK_COLUMN]
        blocks_df = with_ordered_blocks(subset_df, [*by, *order_by])
        carry_cols = {name: f"_carried_{name}" for name in source_cols}
        boundary_exprs = {}
        for name, source in source_cols.items():
            sort_key = F.when(F.col(source).isNotNull(), F.struct(*order_by))
            boundary_exprs[f"_first_{name}"] = F.min_by(source, sort_key)
            boundary_exprs[f"_last_{name}"] = F.max_by(source, sort_key)
        last_cols = {carry_cols[name]: f"_last_{name}" for name in source_cols}
        first_cols = (
            {carry_cols[name]: f"_first_{name}" for name in source_cols}
            if or_first
            else None
        )
        carry_df = add_previous_columns(
            aggregate(blocks_df, keys, **boundary_exprs),
            by,
            [BLOCK_COLUMN],
            last_cols,
            first_cols,
        ).drop(*boundary_exprs)
        return (
            GroupStatsLookup(carry_df, keys)
            .onto_even(
                add_previous_columns(
                    repartition_by_block(blocks_df), keys, order_by, source_cols, None
                )
            )
            .withColumns({name: F.coalesce(name, c) for name, c in carry_cols.items()})
            .drop(BLOCK_COLUMN, *carry_cols.values())
        )

    return apply_by_group_size(df, by, scan_small_groups, scan_large_groups)


def with_ordered_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into evenly sized blocks identified by ``BLOCK_COLUMN``.

    Rows with equal keys share a block. Partition bounds are sampled, so the result is checkpointed
    to keep block assignments stable across reads.
    """
    return reliable_checkpoint(_range_partition(df, order_by))


def repartition_by_block(blocks_df: DataFrame) -> DataFrame:
    """Repartition ``with_ordered_blocks`` output to one block per partition ahead of a window.

    The window's own hash partitioning would assign multiple blocks to some tasks.
    """
    return blocks_df.repartitionById(
        max(blocks_df.rdd.getNumPartitions(), 1), BLOCK_COLUMN
    )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def _before(by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
