"""Structured Streaming jobs that run checks and update ledgers for continuously arriving feeds."""
