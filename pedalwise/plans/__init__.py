"""Composite jobs: the staged hourly job, incremental merges, resumable runs and reports."""
