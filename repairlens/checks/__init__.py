"""Data quality checks, and a framework for defining checks and running them in a single pass."""
