"""Tiled pairwise comparison within groups, with bounded task sizes.

Each input row has an ``id``, the grouping columns, and a ``host`` flag that marks its side of the
comparison: true for the left side (hosts) and false for the right (guests). Each side of an
oversized group is hash-partitioned. A *tile* pairs one partition from each side, so every
left-right pair in a group is compared in exactly one tile. Pairs exist only in a task's in-memory
arrays and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pulsemend.operators.groups import join_group_statistics
from pulsemend.operators.shaping import aggregate


def assign_tiles(
    df: DataFrame, by: Sequence[str], capacity: int, weight: Column | None = None
) -> DataFrame:
    """Add ``tile``, replicating each row once for every tile it belongs to within its group.

    Each side of a tile has a total weight of at most roughly ``capacity``; the row ``weight``
    defaults to 1. ``df`` is scanned twice, so it should be materialized.
    """
    weight = F.lit(1) if weight is None else weight

    def count_partitions(side: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(side, weight)) / capacity), F.lit(1))

    sizes_df = aggregate(
        df,
        by,
        host_parts=count_partitions(F.col("host")),
        guest_parts=count_partitions(~F.col("host")),
    )
    oversized_df = sizes_df.where(F.greatest("host_parts", "guest_parts") > 1)

    grid_rows = F.coalesce("host_parts", F.lit(1))
    grid_cols = F.coalesce("guest_parts", F.lit(1))
    row_start = F.pmod(F.xxhash64("id", F.lit("host")), grid_rows) * grid_cols
    column_start = F.pmod(F.xxhash64("id", F.lit("guest")), grid_cols)
    row_tiles = F.sequence(row_start, row_start + grid_cols - 1)
    column_tiles = F.sequence(column_start, grid_rows * grid_cols - 1, grid_cols)
    tiles = F.explode(F.when(F.col("host"), row_tiles).otherwise(column_tiles))
    return join_group_statistics(df, oversized_df, by).select(
        *df.columns, tiles.alias("tile")
    )


def compare_tiles(
    tiled_df: DataFrame,
    by: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare(hosts, guests)`` to every tile that has rows on both sides."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def compare_tile(tile: pa.Table) -> pa.Table:
        hosts = tile.filter(tile["host"])
        guests = tile.filter(pc.invert(tile["host"]))
        if not (hosts.num_rows and guests.num_rows):
            return arrow_schema.empty_table()
        return compare(hosts, guests).cast(arrow_schema)

    return tiled_df.groupBy(*by, "tile").applyInArrow(compare_tile, schema)
