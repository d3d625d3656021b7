"""LSH bucketing: find texts that share a band with a single shuffle of the band keys.

Nearly every band key belongs to a single text, so counting the keys and joining the counts back
would shuffle them all twice. A window shuffles them once instead. Hot keys, which would cause
partition skew, bypass the window and get their bucket's summary through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

# Maximum number of hot buckets. Their summaries, at 32 bytes each, take up to 16 MiB.
_MAX_HOT_BUCKETS = 2**19
# Expected number of sampled rows for a bucket exactly at the hot threshold.
_HOT_BUCKET_SAMPLES = 16


def get_bucket_members(banded: DataFrame, hot_threshold: int) -> DataFrame:
    """Return each ``id`` of each multi-member ``bucket``, with the minimum id as ``leader``.

    ``banded`` is a materialised table of ``id`` and the array ``bands``. Bucket ids are derived
    from their members, so bands with identical members collapse into one bucket. Buckets of about
    ``hot_threshold`` members or more are not shuffled to a single task. All rows are processed,
    and ``hot_threshold`` does not affect the result.
    """
    entries = banded.select("id", F.explode("bands").alias("band"))
    agg_exprs = {
        "leader": F.min("id"),
        "last": F.max("id"),
        "checksum": F.sum(F.hash("id").cast("bigint")),
    }
    hot_bands = F.broadcast(
        stage_to_parquet(crowded_bands(banded, hot_threshold), "crowded-bands")
    )

    band_window = Window.partitionBy("band")
    regular_entries = entries.join(hot_bands, "band", "left_anti").withColumns(
        {name: expr.over(band_window) for name, expr in agg_exprs.items()}
    )
    hot_entries = entries.join(hot_bands, "band", "left_semi")
    hot_summaries = stage_to_parquet(
        aggregate(hot_entries, ["band"], **agg_exprs), "crowded-buckets"
    )
    return (
        regular_entries.unionByName(
            hot_entries.join(F.broadcast(hot_summaries), "band")
        )
        .filter(F.col("leader") < F.col("last"))
        .select("id", F.xxhash64(*agg_exprs).alias("bucket"), "leader")
        .distinct()
    )


def crowded_bands(
    banded: DataFrame, hot_threshold: int, max_bands: int = _MAX_HOT_BUCKETS
) -> DataFrame:
    """Return the ``band`` keys estimated from a sample to have at least ``hot_threshold`` rows.

    Each must also make up ``1 / max_bands`` of the sampled keys, so at most ``max_bands`` qualify.
    """
    fraction = min(_HOT_BUCKET_SAMPLES / hot_threshold, 1.0)
    sampled = stage_to_parquet(
        banded.sample(fraction, seed=0).select(F.explode("bands").alias("band")),
        "bands",
    )
    min_count = max(hot_threshold * fraction, sampled.count() / max_bands)
    return (
        aggregate(sampled, ["band"], n=F.count("*"))
        .filter(F.col("n") >= min_count)
        .select("band")
    )
