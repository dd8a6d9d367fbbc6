"""Load audits: bronze coverage, missing data and row lineage."""
