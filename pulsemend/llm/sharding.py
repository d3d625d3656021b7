"""Uniformly shuffle rows into shards of exact sizes, using only DataFrame functions.

1. Hash-partition the rows by key.
2. Sample a communication matrix holding the number of rows each partition sends to each shard. It
   follows the multivariate hypergeometric distribution induced by a uniform permutation.
3. Permute each partition and split it into ranges of those sizes.
4. Shuffle the rows to their shards, and permute each shard again.

The first three steps use only the keys. They produce the range boundaries, which let each row look
up its shard locally, so full rows are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.frames import pack_columns, unpack_columns
from pulsemend.operators.groups import GroupStatsLookup
from pulsemend.operators.shaping import aggregate
from pulsemend.session import LARGE_GROUP_ROWS_CONF, reliable_checkpoint, limit


def shuffle_into_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Shard sizes differ by at most one, with larger shards first, and every permutation is equally
    likely. The result depends only on the keys and the seed, not on files or the cluster. Each
    output partition is a sorted, contiguous segment of one shard; no task holds a whole shard.

    Only ``key`` is used, and it may be null. Rows with duplicate keys still get unique slots: they
    are distinguished by their position in a checkpoint, so the result is then reproducible only
    for the same input layout. Empty input gives empty output. ``df`` is scanned several times, all
    but once for the key alone, so it should be materialized.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df, total_rows = _assign_unique_ids(df, key)

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), "identity")

    # About sqrt(total_rows) / 8 partitions keep the partitions and the matrix small at any scale.
    levels = max(1, total_rows.bit_length() // 2 - 3)
    sort_key = F.struct(seeded_hash("first order").alias("draw"), "identity")
    partitioned_df = keyed_df.withColumns(
        {
            "partition": F.pmod(seeded_hash("partition"), F.lit(2**levels)),
            "ticket": sort_key,
        }
    )
    sizes_df = aggregate(partitioned_df, ["partition"], n_rows=F.count("*"))
    matrix_df = sample_communication_matrix(sizes_df, num_shards, levels, seed)
    assigned_df = GroupStatsLookup(
        _assign_shard_ranges(partitioned_df, matrix_df), ["partition"]
    ).onto_even(partitioned_df)
    assigned_df = assigned_df.withColumn("shard", _lookup_shard(num_shards)).drop(
        "runs", "ticket"
    )
    shuffled_df = _shuffle_and_number_rows(
        assigned_df.withColumn("turn", _uniform(seeded_hash("order"))),
        num_shards,
        total_rows,
    )
    return unpack_columns(shuffled_df, {"shard": F.col("shard"), "slot": F.col("slot")})


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id", seed: int = 0
) -> None:
    """Write the output of ``shuffle_into_shards`` to a new path as Parquet partitioned by shard."""
    shuffled_df = shuffle_into_shards(df, num_shards, key, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def sample_communication_matrix(
    sizes_df: DataFrame, num_shards: int, levels: int, seed: int
) -> DataFrame:
    """Sample ``n_rows`` for each ``partition`` and ``shard``, omitting zero entries.

    ``sizes_df`` has ``n_rows`` for at most ``2 ** levels`` partitions. They start as one group
    whose quota for each shard is that shard's size. Each level splits every group in two, and the
    first half samples its share of the quotas without replacement.
    """
    partitions, quotas = F.col("parts"), F.col("owed")
    root_df = sizes_df.agg(
        F.sort_array(F.collect_list(F.struct("partition", "n_rows"))).alias("parts"),
        F.sum("n_rows").alias("total"),
    ).filter(F.col("total") > 0)
    shard_sizes = F.transform(
        F.sequence(F.lit(num_shards - 1), F.lit(0), F.lit(-1)),
        lambda offset: F.call_function(
            "div", F.col("total") + offset, F.lit(num_shards)
        ),
    )
    groups_df = root_df.select(partitions, shard_sizes.alias("owed"))

    midpoint = F.ceil(F.size(partitions) / 2).cast("int")
    left = F.slice(partitions, 1, midpoint)
    right = F.slice(partitions, midpoint + 1, F.size(partitions) - midpoint)
    salt = F.xxhash64(F.lit(seed), F.size(partitions), partitions[0]["partition"])
    left_quotas = multivariate_hypergeometric(quotas, _sum(left["n_rows"]), salt)
    right_quotas = F.zip_with(quotas, "drawn", lambda quota, sampled: quota - sampled)
    halves = F.array(
        F.struct(left.alias("parts"), F.col("drawn").alias("owed")),
        F.struct(right.alias("parts"), right_quotas.alias("owed")),
    )
    for level in range(1, levels + 1):
        groups_df = (
            groups_df.withColumn("drawn", left_quotas)
            .select(F.inline(halves))
            .filter(F.size(partitions) > 0)
        )
        if level % 8 == 0:
            groups_df = groups_df.repartition(2**8, partitions[0]["partition"])
    entries = F.posexplode(quotas).alias("shard", "n_rows")
    return groups_df.select(
        partitions[0]["partition"].alias("partition"), entries
    ).filter("n_rows > 0")


def multivariate_hypergeometric(
    category_sizes: Column, n_draws: Column, salt: Column
) -> Column:
    """Sample the count of each category in ``n_draws`` draws without replacement."""

    def make_state(
        counts: Column, remaining_draws: Column, population: Column
    ) -> Column:
        return F.struct(
            counts.alias("drawn"),
            remaining_draws.alias("to_draw"),
            population.alias("in_urn"),
        )

    def sample_category(acc: Column, n_good: Column) -> Column:
        counts = acc["drawn"]
        remaining_draws = acc["to_draw"]
        n_bad = acc["in_urn"] - n_good
        return _hypergeometric(
            n_good,
            n_bad,
            remaining_draws,
            F.xxhash64(salt, F.size(counts)),
            then=lambda k: make_state(
                F.array_append(counts, k), remaining_draws - k, n_bad
            ),
        )

    initial_state = make_state(
        F.array().cast("array<bigint>"), n_draws, _sum(category_sizes)
    )
    return F.aggregate(
        category_sizes, initial_state, sample_category, lambda acc: acc["drawn"]
    )


def _hypergeometric(
    n_good: Column,
    n_bad: Column,
    n_draws: Column,
    salt: Column,
    then: Callable[[Column], Column],
) -> Column:
    """Sample the number of successes from a hypergeometric distribution and apply ``then`` to it.

    Uses the Gumbel-max trick: the outcome with the largest log-probability plus Gumbel noise is an
    exact sample. Outcomes far from the mean are skipped, because noise generated from 52 random
    bits is never large enough to make them the maximum.
    """
    mean = n_draws.cast("double") * n_good / F.greatest(n_good + n_bad, F.lit(1))
    margin = 10 * F.sqrt(mean) + 40
    lower_bound = F.greatest(F.lit(0), n_draws - n_bad, F.floor(mean - margin))
    upper_bound = F.least(n_good, n_draws, F.ceil(mean + margin))

    def make_state(log_prob: Column, best: Column) -> Column:
        return F.struct(log_prob.alias("log_chance"), best.alias("best"))

    def make_candidate(score: Column, k: Column) -> Column:
        return F.struct(score.alias("height"), k.alias("hits"))

    def update_best(acc: Column, k: Column) -> Column:
        score = acc["log_chance"] - F.log(-F.log(_uniform(F.xxhash64(salt, k))))
        pmf_ratio = (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
        best = F.greatest(acc["best"], make_candidate(score, k))
        return make_state(acc["log_chance"] + F.log(pmf_ratio), best)

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(-math.inf), lower_bound)
    )
    outcomes = F.sequence(lower_bound, upper_bound)
    return F.aggregate(
        outcomes, initial_state, update_best, lambda acc: then(acc["best"]["hits"])
    )


def _assign_unique_ids(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the packed rows with a unique ``identity`` column, and the row count."""

    def with_identity(position: Column) -> DataFrame:
        identity = F.struct(column_named(key).alias("key"), position.alias("position"))
        return pack_columns(df, identity=identity)

    keyed_df = with_identity(F.lit(0))
    total_rows, n_distinct = keyed_df.agg(
        F.count("*"), F.count_distinct("identity")
    ).first()
    if n_distinct == total_rows:
        return keyed_df, total_rows
    return (
        reliable_checkpoint(with_identity(F.monotonically_increasing_id())),
        total_rows,
    )


def _assign_shard_ranges(partitioned_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Permute each partition and collect each shard's first sort key (``ticket``) into ``runs``."""
    window = Window.partitionBy("partition")
    start_rank = F.sum("n_rows").over(window.orderBy("shard")) - F.col("n_rows") + 1
    boundary_lookup = GroupStatsLookup(
        matrix_df.select("partition", start_rank.alias("rank"), "shard"),
        ["partition", "rank"],
    )
    rank = F.row_number().over(window.orderBy("ticket")).cast("bigint")
    boundaries_df = boundary_lookup.onto_even(
        partitioned_df.select("partition", "ticket", rank.alias("rank")), "inner"
    )
    range_starts = F.sort_array(F.collect_list(F.struct("shard", "ticket")))
    return aggregate(boundaries_df, ["partition"], runs=range_starts)


def _lookup_shard(num_shards: int) -> Column:
    """Binary search ``runs`` for the last shard that starts at or before the row's sort key."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get("runs", index + step)["ticket"] <= F.col("ticket")
        return F.when(can_advance, index + step).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(num_shards.bit_length()))])
    return F.get("runs", F.aggregate(steps, F.lit(0), advance))["shard"]


def _shuffle_and_number_rows(
    df: DataFrame, num_shards: int, total_rows: int
) -> DataFrame:
    """Repartition by shard and ``turn`` range, and number each shard's rows in ``turn`` order."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments_per_shard = math.ceil(
        max(shuffle_partitions, total_rows / limit(spark, LARGE_GROUP_ROWS_CONF))
        / num_shards
    )
    segment_id = F.col("shard") * segments_per_shard + F.floor(
        F.col("turn") * segments_per_shard
    ).cast("int")
    df = df.withColumn("stretch", segment_id)

    sizes_df = aggregate(df, ["shard", "stretch"], n_rows=F.count("*"))
    offset = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("n_rows")
    offset_lookup = GroupStatsLookup(
        sizes_df.select("stretch", offset.alias("start")), ["stretch"]
    )
    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("turn", "identity")
    )
    shuffled_df = offset_lookup.onto_even(df).repartitionById(
        num_shards * segments_per_shard, "stretch"
    )
    return shuffled_df.withColumn("slot", F.col("start") + row_number - 1)


def _uniform(random_bits: Column) -> Column:
    """Convert random bits to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
