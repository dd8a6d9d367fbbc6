"""Declarative data quality tests, table contracts, quarantine and profiling."""
