"""Two-way additive heart rate model: global mean + subject effect + hourly slot effect.

The effects minimise the squared error with an L2 penalty. Given the slot effects ``b``, each
subject effect has a closed form, so all subjects can be eliminated from the normal equations. With
``n`` the reading count per subject and slot, ``N`` its totals and ``R`` the residual sums:

    (N[t] + 1) b[t] - sum_i n[i,t] (n[i] . b) / (N[i] + 1) = R[t] - sum_i n[i,t] R[i] / (N[i] + 1)

For up to a few months of slots, this system is built in one pass and solved directly. Larger
systems use the conjugate gradient method, with every vector stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemend.functions.clock import epoch_microseconds
from pulsemend.functions.values import finite
from pulsemend.operators.groups import GroupStatsLookup, join_group_statistics
from pulsemend.operators.shaping import aggregate
from pulsemend.session import reliable_checkpoint

# The direct solver holds a square matrix of up to this dimension in each task (32 MB at most).
MAX_DIRECT_SLOTS = 2048

_SUBJECT_BATCH_SIZE = 1024
# All eigenvalues of the system are at least 1, so the residual norm bounds each effect's error.
_RESIDUAL_TOLERANCE = 1e-8


def impute_from_effects(
    readings: DataFrame, measure: str = "bpm", max_direct_slots: int = MAX_DIRECT_SLOTS
) -> DataFrame:
    """Return timestamped readings missing ``measure``, with a prediction in ``<measure>_fill``.

    The prediction is null if the subject or the slot has no observed values.
    """
    slotted_df = readings.filter(F.isnotnull("time")).withColumn(
        "slot", epoch_microseconds("time")
    )
    is_observed = finite(measure).isNotNull()
    mean = slotted_df.filter(is_observed).agg(F.avg(measure)).first()[0] or 0.0
    aggs = {"n": F.count("*"), "residual": F.sum(F.col(measure) - mean)}
    cells = reliable_checkpoint(
        aggregate(slotted_df.filter(is_observed), ["id", "slot"], **aggs)
    )

    slot_totals = aggregate(cells, ["slot"], n=F.sum("n"), residual=F.sum("residual"))
    slot_rows = slot_totals.orderBy("slot").take(max_direct_slots + 1)
    if 0 < len(slot_rows) <= max_direct_slots:
        slot_effects = _solve_directly(cells, *map(np.array, zip(*slot_rows)))
    else:
        slot_effects = _solve_iteratively(cells)

    slot_lookup = GroupStatsLookup(slot_effects, ["slot"])
    adjusted_residual = F.col("residual") - F.col("n") * F.col("b")
    subject_effects = _fit_subject_effects(slot_lookup.onto(cells), adjusted_residual)
    missing_df = slot_lookup.onto(
        join_group_statistics(slotted_df.filter(~is_observed), subject_effects, ["id"])
    )
    prediction = mean + F.col("level") + F.col("b")
    return missing_df.select(*readings.columns, prediction.alias(f"{measure}_fill"))


def _fit_subject_effects(cells: DataFrame, target: Column) -> DataFrame:
    """Fit each subject's regularised effect, ``level``, to the per-cell ``target``."""
    return aggregate(cells, ["id"], level=F.sum(target) / (F.sum("n") + 1))


def _solve_directly(
    cells: DataFrame, slots: np.ndarray, counts: np.ndarray, residuals: np.ndarray
) -> DataFrame:
    n_slots = len(slots)
    chunk_size = _SUBJECT_BATCH_SIZE

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum both subject terms for a partition; the last column is the right-hand side term."""
        sums = None
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                visits = chunk["visits"].flatten()
                row_idx = np.repeat(
                    np.arange(chunk.num_rows), chunk["visits"].value_lengths()
                )
                dense = np.zeros((chunk.num_rows, n_slots + 1))
                dense[row_idx, np.searchsorted(slots, visits.field("slot"))] = (
                    visits.field("n")
                )
                dense[:, n_slots] = chunk["residual"]
                weights = dense[:, :n_slots] / (
                    dense[:, :n_slots].sum(axis=1, keepdims=True) + 1
                )
                sums = weights.T @ dense + (0 if sums is None else sums)
        if sums is not None:
            yield pa.record_batch({"position": np.arange(n_slots), "sums": list(sums)})

    # collect_list is bounded: at most one entry per slot, and the caller checked the slot count.
    subjects = aggregate(
        cells,
        ["id"],
        visits=F.collect_list(F.struct("slot", "n")),
        residual=F.sum("residual"),
    )
    partials = subjects.drop("id").mapInArrow(
        compute_partial_sums, "position bigint, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    totals = (
        aggregate(partials, ["position"], sums=vector_sum).toArrow().sort_by("position")
    )
    sums = (
        totals["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_slots, n_slots + 1)
    )
    effects = np.linalg.solve(
        np.diag(counts + 1.0) - sums[:, :n_slots], residuals - sums[:, n_slots]
    )
    return cells.sparkSession.createDataFrame(pa.table({"slot": slots, "b": effects}))


def _solve_iteratively(cells: DataFrame) -> DataFrame:
    """Solve for the slot effects by conjugate gradients, preconditioned by per-slot counts."""

    def sum_slot_residuals(df: DataFrame, target: Column, output_col: str) -> DataFrame:
        """Sum ``target`` per slot after subtracting the fitted subject effects."""
        joined_df = GroupStatsLookup(
            _fit_subject_effects(df, target), ["id"]
        ).onto_even(df)
        residual_sum = F.sum(target - F.col("n") * F.col("level"))
        return aggregate(
            joined_df, ["slot"], **{output_col: residual_sum}, weight=F.sum("n") + 1
        )

    error = F.col("error")
    direction = F.col("direction")
    preconditioned = error / F.col("weight")
    matvec = F.col("response") + direction
    initial_df = sum_slot_residuals(cells, F.col("residual"), "error")
    state = reliable_checkpoint(
        initial_df.withColumns({"b": F.lit(0.0), "direction": F.lit(0.0)})
    )
    prev_rho = 1.0
    while True:
        rho, norm = state.agg(
            F.sum(error * preconditioned), F.sqrt(F.sum(error * error))
        ).first()
        if norm is None or not norm > _RESIDUAL_TOLERANCE:
            return state.select("slot", "b")
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        direction_df = join_group_statistics(
            cells, state.select("slot", "direction"), ["slot"]
        )
        response = sum_slot_residuals(
            direction_df, F.col("n") * direction, "response"
        ).drop("weight")
        state = reliable_checkpoint(state.join(response, "slot"))
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "b": F.col("b") + step_size * direction,
            "error": error - step_size * matvec,
        }
        state = state.withColumns(updates).drop("response")
        prev_rho = rho
