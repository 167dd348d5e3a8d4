"""Data corrections derived from the other feeds, and their impact on the findings."""
