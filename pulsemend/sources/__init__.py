"""Data sources and sinks: tables, CSV exports, brokers and databases."""
