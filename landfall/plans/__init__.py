"""Batch jobs that load and maintain the data lake: ingestion, builds, refreshes, revisions and exports."""
