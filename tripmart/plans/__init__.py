"""Multi-step pipelines: model build, refresh and update."""
