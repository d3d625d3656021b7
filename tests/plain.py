"""Pure Python checks for approximate results that have no exact SQL reference."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pytest
from pyspark.sql import Row

from pulsemend.schema import MISSING_MARKERS


def finite_values(numbers: Iterable[float | None]) -> list[float]:
    """Return the values that are not null, NaN or infinite."""
    return [x for x in numbers if x is not None and math.isfinite(x)]


def values_near_quantile(sorted_values: Sequence[float], p: float) -> Sequence[float]:
    """Return the values within 1% rank error of quantile ``p``."""
    n = len(sorted_values)
    return sorted_values[
        max(math.floor((p - 0.01) * n), 1) - 1 : math.ceil((p + 0.01) * n)
    ]


def is_near_quantile(
    estimate: float | None, sorted_values: Sequence[float], p: float
) -> bool:
    """Return whether ``estimate`` is in ``values_near_quantile``, or is null for empty input."""
    return (
        estimate in values_near_quantile(sorted_values, p)
        if len(sorted_values)
        else estimate is None
    )


def assert_repaired_with_close_quartiles(
    before: Sequence[Row], after: Sequence[Row]
) -> None:
    """Assert ``after`` is ``before`` repaired as one batch, allowing 1% quartile rank error."""
    for name in ("id", "date", "hour", "time"):
        assert [row[name] for row in after] == [row[name] for row in before]

    def is_clipped_and_imputed(name: str, lower: float, upper: float) -> bool:
        raw = np.array([row[name] for row in before], dtype=float)
        is_finite = np.isfinite(raw)
        clipped = np.clip(raw, lower, upper)
        expected = np.where(is_finite, clipped, clipped[is_finite].mean())
        return np.allclose([row[name] for row in after], expected, rtol=1e-9)

    assert is_clipped_and_imputed("temperature", -math.inf, math.inf)
    bpm = finite_values(row.bpm for row in before)
    mean = statistics.fmean(bpm)
    max_deviation = 3 * statistics.stdev(bpm)
    assert is_clipped_and_imputed("bpm", mean - max_deviation, mean + max_deviation)
    for name in ("calories", "distance", "steps"):
        sorted_values = sorted(finite_values(row[name] for row in before))
        repaired_max = pytest.approx(max(row[name] for row in after))
        assert any(
            is_clipped_and_imputed(name, q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
            for q1 in set(values_near_quantile(sorted_values, 0.25))
            for q3 in set(values_near_quantile(sorted_values, 0.75))
            if min(q3 + 3 * (q3 - q1), sorted_values[-1]) == repaired_max
        )

    for name in ("age", "gender", "bmi"):
        pairs = [(old[name], new[name]) for old, new in zip(before, after)]
        counts = Counter(old for old, _ in pairs if old not in (None, *MISSING_MARKERS))
        assert all(old == new for old, new in pairs if old in counts)
        (fill_value,) = {new for old, new in pairs if old not in counts}
        assert fill_value in counts
        assert name == "bmi" or fill_value == min(
            counts, key=lambda label: (-counts[label], label)
        )
