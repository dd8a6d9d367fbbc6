"""Bronze ingestion: the monthly file manifest, trips, the zone list and code mappings."""
