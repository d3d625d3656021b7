"""Thresholds and defaults for filtering and repairing readings."""

from __future__ import annotations

from dataclasses import dataclass

from pulsemend.schema import MISSING_MARKERS

# Absolute tolerance for floating-point comparisons.
EPSILON = 0.000001
# In a smaller sample, no value can be three sample standard deviations from the mean.
MIN_SIGMA_VALUES = 11


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for cleaning readings. Derive variants with ``dataclasses.replace``.

    Attributes:
        id_gaps: Missing-value markers for ``id``.
        label_gaps: Missing-value markers for ``age``, ``gender`` and ``bmi``.
        min_fields: Minimum number of non-null fields, out of eleven, required to keep a reading.
        iqr_measures: Skewed measures, capped at ``iqr_factor`` IQRs below Q1 and above Q3.
        sigma_measures: Approximately normal measures, capped at ``sigma_factor`` standard
            deviations from the mean.
        exact_quartiles: If false, all groups use approximate quartiles regardless of size, which
            saves a pass. Results are within 1% rank error but may vary with row order.
        default_age: Fallback mode for a group with no age values; likewise for gender and BMI.
        gaps_compete: Whether missing labels are candidates for the mode and for random sampling.
        seed: Random seed for ``bmi`` imputation.
    """

    id_gaps: tuple[str, ...] = MISSING_MARKERS
    label_gaps: tuple[str, ...] = MISSING_MARKERS
    min_fields: int = 5
    iqr_measures: tuple[str, ...] = ("calories", "distance", "steps")
    iqr_factor: float = 3.0
    sigma_measures: tuple[str, ...] = ("bpm",)
    sigma_factor: float = 3.0
    exact_quartiles: bool = True
    default_age: str = "<30"
    default_gender: str = "MALE"
    default_bmi: str = "<30"
    gaps_compete: bool = False
    seed: int | str = 0

    def __post_init__(self) -> None:
        if self.iqr_factor < 0 or self.sigma_factor < 0:
            raise ValueError("fence factors must not be negative")
        if set(self.iqr_measures) & set(self.sigma_measures):
            raise ValueError(
                "a measure is capped by quartiles or by deviations, not by both"
            )

    def default_label(self, label: str) -> str:
        """Return the fallback value of ``label`` for a group with no mode."""
        defaults = {
            "age": self.default_age,
            "gender": self.default_gender,
            "bmi": self.default_bmi,
        }
        return defaults[label]


STANDARD_RULES = CleaningRules()

# For producers that send unknown labels as empty strings and treat "NaN" as a regular string.
BLANK_LABEL_RULES = CleaningRules(
    id_gaps=(),
    label_gaps=("",),
    default_age="less30",
    default_bmi="less30",
    gaps_compete=True,
)
