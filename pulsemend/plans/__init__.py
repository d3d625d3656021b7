"""Named queries: each takes a session and a data directory, runs one job and returns its result.

Queries write any output to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
is a DuckDB SQL reference implementation of its sibling module, and tests check that they match.
"""
