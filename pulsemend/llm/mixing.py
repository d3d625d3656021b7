"""Mix sources to target weights using balanced sampling (the cube method).

A source's target determines the expected number of copies of each of its documents. The integer
part is always included, and the fractional part is the inclusion probability of one extra copy.
The *flight phase* runs an unbiased random walk on these probabilities, preserving the source's
expected word and document counts, until at most two are fractional. Each block of a source is
sampled independently, then the undecided units are pooled for another round. The *landing phase*
resolves the last two.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.frames import ROW_COLUMN, pack_columns, text_column, unpack_columns
from pulsemend.operators.groups import GroupStatsLookup, null_safe_join
from pulsemend.operators.ordering import with_row_number
from pulsemend.operators.shaping import aggregate
from pulsemend.session import stage_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]

_UNIT_KEY = ["id", "source", "ticket"]
_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")
_PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), per-source ``source_size`` and ``target``, and ``copies`` to emit.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    cycled over the sources in code point order, nulls last. A budget of ``scale`` times the total
    word count is allocated by weight. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources. Each source's sampled word count is
    within half a document of its target, and its document count is within two of the expected
    value. The result depends only on the data and ``seed``.

    A null source forms its own group, null or empty text has size 0, and ids may be null. Rows with
    the same id, source and text form one sampling unit, weighted by row count, and get the same
    ``copies``. Empty input produces empty output. Each task processes about ``block_rows``
    documents at a time, regardless of source size. ``documents`` is scanned more than once, so it
    should be materialized.
    """
    plan_df = _build_mix_plan(
        documents, weights, scale, max_copies, key, text, source, block_rows, seed
    )
    return unpack_columns(plan_df, {name: F.col(name) for name in _OUTPUT_COLUMNS})


def mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated ``copies`` times as computed by ``plan_mix``."""
    plan_df = _build_mix_plan(
        documents, weights, scale, max_copies, key, text, source, block_rows, seed
    )
    return plan_df.select(
        ROW_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select(f"{ROW_COLUMN}.*")


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round inclusion probabilities to 0 or 1, preserving ``probs @ balancing_vars``.

    At most one probability per column of ``balancing_vars`` remains fractional. Each step perturbs
    the first undecided unit and adjusts the others to compensate, weighted by their Bernoulli
    variance, until some probability reaches 0 or 1. Units are therefore decided roughly in order.
    """
    probs = probs.copy()
    while (
        len(undecided := np.flatnonzero((probs > 0) & (probs < 1)))
        > balancing_vars.shape[1]
    ):
        p = probs[undecided]
        std_dev = np.sqrt(p * (1 - p))
        direction = std_dev * _null_vector(balancing_vars[undecided] * std_dev[:, None])
        magnitude = np.maximum(np.abs(direction), 1e-300)
        max_forward = (np.where(direction > 0, 1 - p, p) / magnitude).min()
        max_backward = (np.where(direction > 0, p, 1 - p) / magnitude).min()
        p += direction * (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[undecided] = np.where(
            np.abs(p - p.round()) < _PROBABILITY_TOLERANCE, p.round(), p
        )
    return probs


def _null_vector(constraints: np.ndarray) -> np.ndarray:
    """Return the first nonzero projection of a standard basis vector onto the constraints' null space."""
    basis = np.linalg.qr(constraints).Q
    pivot = np.argmax(np.einsum("ij,ij->i", basis, basis) < 1 - 1e-6)
    vector = -basis @ basis[pivot]
    vector[pivot] += 1
    return vector


def _build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    scale: float,
    max_copies: int,
    key: str,
    text: str,
    source: str,
    block_rows: int,
    seed: int,
) -> DataFrame:
    if scale < 0 or max_copies < 1 or block_rows < 8:
        raise ValueError("scale must be at least 0, max_copies 1 and block_rows 8")
    key_exprs = {
        "id": column_named(key),
        "source": column_named(source).cast("string"),
        "ticket": F.xxhash64(F.lit(seed), column_named(key), column_named(text)),
    }
    word_count = F.regexp_count(text_column(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    sizes_df = documents.select(
        *[key_exprs[name].alias(name) for name in _UNIT_KEY], word_count.alias("size")
    )
    units = stage_to_parquet(
        aggregate(sizes_df, _UNIT_KEY, size=F.max("size"), n_rows=F.count("*")), "sizes"
    )

    total_words = F.sum(F.col("size") * F.col("n_rows"))
    num_blocks = F.ceil(F.count("*") / block_rows)
    sources = aggregate(units, ["source"], source_size=total_words, blocks=num_blocks)
    sources = _with_targets(
        stage_to_parquet(_with_weights(sources, weights), "sources"), scale, max_copies
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    probs_df = GroupStatsLookup(sources, ["source"]).onto(units).drop("weight")
    probs_df = probs_df.withColumns(
        {"certain": F.floor(rate), "chance": rate - F.floor(rate)}
    )

    rounded_df = _round_probabilities(
        probs_df, sources.agg(F.max("blocks")).first()[0] or 1, block_rows
    )
    plan_df = rounded_df.withColumn(
        "copies", (F.col("certain") + F.col("chance")).cast("int")
    )
    return null_safe_join(
        pack_columns(documents, **key_exprs),
        plan_df.select(*_UNIT_KEY, *_OUTPUT_COLUMNS),
        _UNIT_KEY,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ordered_df = sources.withColumn("is_null", F.isnull("source"))
    ordered_df = with_row_number(ordered_df, [], ["is_null", "source"], "place")
    weight = F.lit(list(map(float, values)))[
        ((F.col("place") - 1) % len(values)).cast("int")
    ]
    return ordered_df.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        # Sum as decimals so the result does not depend on aggregation order.
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        candidate = (
            (scale * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if candidate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = candidate


def _round_probabilities(
    units: DataFrame, max_blocks: int, block_rows: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1, using fewer ``blocks`` per source in each iteration."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while True:
        block_id = F.pmod(F.xxhash64("ticket", "blocks"), "blocks")
        blocks_df = units.withColumn("block", block_id)
        sampled_df = blocks_df.groupBy("source", "block").applyInArrow(
            _sample_block, blocks_df.schema
        )
        sampled_df = stage_to_parquet(sampled_df, "flight")
        decided_dfs.append(sampled_df.filter(~is_undecided))
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, decided_dfs)
        units = sampled_df.filter(is_undecided).withColumn(
            "blocks", F.ceil(2 * F.col("blocks") / block_rows)
        )
        max_blocks = math.ceil(2 * max_blocks / block_rows)


def _sample_block(units: pa.Table) -> pa.Table:
    """Run the flight phase on one block, longest documents first to leave short ones for the landing phase.

    If this is the source's only block, also run the landing phase: drop the document count
    constraint, rerun the flight phase on word count alone, and round the remaining probability.
    """
    units = units.sort_by([("size", "descending"), ("ticket", "ascending")])
    row_counts = units["n_rows"].to_numpy()
    word_counts = units["size"].to_numpy()
    balancing_vars = np.column_stack([row_counts * word_counts, row_counts]).astype(
        np.float64
    )
    num_blocks = units["blocks"][0].as_py()
    hashes = units["ticket"].to_numpy().view(np.uint64)
    rng = np.random.default_rng([num_blocks, int(np.bitwise_xor.reduce(hashes))])
    probs = run_flight_phase(units["chance"].to_numpy(), balancing_vars, rng)
    if num_blocks == 1:
        probs = run_flight_phase(probs, balancing_vars[:, :1], rng).round()
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )
