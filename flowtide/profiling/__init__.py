"""Data profiling for the flow and usage tables: distributions, coverage and data quality."""
