"""Cleaning, repair and monitoring of hourly wearable readings on Spark tables and streams."""

from pulsemend.rules import BLANK_LABEL_RULES, STANDARD_RULES, CleaningRules

__all__ = ["BLANK_LABEL_RULES", "STANDARD_RULES", "CleaningRules"]
