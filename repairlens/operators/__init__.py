"""Generic operators on DataFrames and column names, with no repair-specific logic."""
