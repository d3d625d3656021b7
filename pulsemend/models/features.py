"""Encode labels as numeric model features. Unparseable labels become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_male() -> Column:
    """Encode ``MALE`` as 1 and ``FEMALE`` as 0, ignoring case and surrounding spaces."""
    gender = F.upper(F.trim("gender"))
    return F.when(gender.isin("MALE", "FEMALE"), (gender == "MALE").cast("double"))


def band_value(label_col: str) -> Column:
    """Parse a band such as ``22.0``; open-ended bands (``<19``, ``>=25``) are offset by -2 or 2."""
    band = F.col(label_col)
    is_below = band.startswith("<")
    is_above = band.startswith(">") | band.startswith("≥")
    prefix_length = (is_below | is_above).cast("int") + band.contains("=").cast("int")
    bound = F.substr(band, prefix_length + 1).try_cast("double")
    offset = F.when(is_below, -2).when(is_above, 2).otherwise(0)
    return F.when(F.abs(bound) < 200, bound + offset)
