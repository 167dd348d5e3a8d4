"""Batch jobs that persist data: the daily run, backfills and merges of delivered files."""
