"""Output storage: warehouse tables, CSV exports and the shared scratch directory."""
