"""Imputation and detection models, fitted on small Spark aggregates and applied with Spark."""
