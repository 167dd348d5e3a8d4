"""Data profiling of the extracts and root-cause analysis of check failures."""
