"""K-means clustering of subjects by hourly activity profile.

MLlib's k-means uses a single initialisation that depends on partitioning. This implementation uses
multiple hash-seeded restarts, so results are reproducible. All restarts share each pass over the
profiles, and the one with the lowest cost on the full dataset is selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.models.moments import array_literal
from pulsemend.operators.shaping import aggregate
from pulsemend.session import reliable_checkpoint

DAY_HOURS = 24

_NUM_INITS = 30
# Convergence threshold on the relative decrease in the sum of squared distances.
_TOLERANCE = 1e-5
# Looser threshold for comparing restarts; only the best one is run to full convergence.
_INIT_TOLERANCE = 1e-3


def build_activity_profiles(readings: DataFrame) -> DataFrame:
    """Return ``id``, ``n_rows`` and ``profile``, the fraction of readings with steps by hour.

    Only subjects with readings in all 24 hours of the day are included.
    """
    hourly = aggregate(
        readings.filter(F.isnotnull("time") & F.isnotnull("steps")),
        ["id", F.hour("time").alias("hour")],
        n_rows=F.count("*"),
        share=F.count_if(F.col("steps") > 0) / F.count("*"),
    )
    profile = F.sort_array(F.collect_list(F.struct("hour", "share")))["share"]
    subjects = aggregate(hourly, ["id"], n_rows=F.sum("n_rows"), profile=profile)
    return subjects.filter(F.size("profile") == DAY_HOURS)


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add ``cluster``, its ``mean_profile``, and each profile's ``sq_distance`` to that mean.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer. Only
    centroids are collected to the driver.
    """
    profiles = reliable_checkpoint(profiles)
    centroids = means = np.zeros((1, DAY_HOURS))
    if (restarts := init_centroids(profiles, k, seed)).size:
        restarts, costs = run_kmeans_restarts(profiles, restarts)
        # Restarts with the same clusters differ only by rounding error, so pick the first.
        centroids, means = _refine_centroids(
            profiles, restarts[np.argmax(costs <= costs.min() * (1 + 1e-9))]
        )
    return (
        profiles.withColumn("cluster", _nearest(centroids))
        .withColumn("mean_profile", array_literal(means)[F.col("cluster")])
        .withColumn("sq_distance", _squared_distance(F.col("mean_profile")))
    )


def init_centroids(profiles: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return the initial k-means++ centroids, indexed by restart, cluster and hour.

    Each pass adds one centroid per restart by weighted sampling with exponential keys. A profile's
    weight is its squared distance to the nearest centroid already chosen.
    """
    candidates = profiles.withColumn("start", F.explode(F.lit(list(range(_NUM_INITS)))))
    restarts = np.zeros((_NUM_INITS, 0, DAY_HOURS))
    weight = F.lit(1.0)
    for step in range(k):
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(step), "start", "id"), 12
        )
        sort_key = F.struct(-F.log((hash_bits + 0.5) / 2**52) / F.col("odds"), "id")
        eligible = candidates.withColumn("odds", weight).filter(F.col("odds") > 0)
        sampled = sorted(
            aggregate(eligible, ["start"], won=F.min_by("profile", sort_key)).collect()
        )
        if not sampled:
            break
        restarts = np.concatenate([restarts, [[row.won] for row in sampled]], axis=1)
        weight = F.array_min(
            F.transform(array_literal(restarts)[F.col("start")], _squared_distance)
        )
    return restarts


def run_kmeans_restarts(
    profiles: DataFrame, restarts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for all restarts and return their centroids and total costs."""
    accepted = restarts.copy()
    costs = np.full(len(restarts), np.inf)
    active = np.arange(len(restarts))
    centroids = restarts
    while len(active):
        totals = _cluster_totals(profiles, centroids)
        sums = totals[..., :-2]
        sizes = totals[..., -2:-1]
        cost = totals[..., -1].sum(axis=1)
        is_valid = sizes.all(axis=(1, 2))
        accepted[active[is_valid]], costs[active[is_valid]] = (
            centroids[is_valid],
            cost[is_valid],
        )
        means = sums / np.maximum(sizes, 1)
        improvement = (sizes * (means - centroids) ** 2).sum(axis=(1, 2))
        should_continue = is_valid & (improvement > _INIT_TOLERANCE * cost + 1e-20)
        active = active[should_continue]
        centroids = means[should_continue]
    return accepted, costs


def _cluster_totals(profiles: DataFrame, restarts: np.ndarray) -> np.ndarray:
    """Return the profile sum, member count and cost for each restart and cluster."""
    shape = (*restarts.shape[:2], DAY_HOURS + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = batch["profile"].flatten().to_numpy().reshape(-1, DAY_HOURS)
            for centroids, restart_totals in zip(restarts, totals):
                distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
                terms = np.column_stack(
                    [points, np.ones(len(points)), distances.min(axis=1)]
                )
                np.add.at(restart_totals, distances.argmin(axis=1), terms)
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    partials = profiles.select("profile").mapInArrow(
        compute_partial_sums, "place bigint, total double"
    )
    rows = sorted(aggregate(partials, ["place"], total=F.sum("total")).collect())
    return np.array([row.total for row in rows]).reshape(shape)


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all profiles and return the final centroids and cluster means."""
    mean = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(DAY_HOURS)])
    accepted = (centroids, centroids)
    while True:
        distance = _squared_distance(array_literal(centroids)[F.col("cluster")])
        assigned_df = profiles.withColumn("cluster", _nearest(centroids))
        stats = aggregate(
            assigned_df, ["cluster"], n=F.count("*"), cost=F.sum(distance), mean=mean
        )
        _, sizes, costs, means = map(np.array, zip(*sorted(stats.collect())))
        if len(means) < len(centroids):
            return accepted
        accepted = (centroids, means)
        improvement = sizes @ ((means - centroids) ** 2).sum(axis=1)
        if improvement <= _TOLERANCE * costs.sum() + 1e-20:
            return accepted
        centroids = means


def _nearest(centroids: np.ndarray) -> Column:
    distances = F.transform(
        array_literal(centroids),
        lambda centre, i: F.struct(
            _squared_distance(centre).alias("distance"), i.alias("cluster")
        ),
    )
    return F.array_min(distances)["cluster"]


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
