"""A taxi-trip warehouse on Spark: monthly loads, a star schema, audits, checks and reports."""

__version__ = "0.1.0"
