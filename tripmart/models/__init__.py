"""Staging, silver and star schema models, and the fact table's physical layout."""
