"""Findings and cases: summaries, reports, and the ledgers used to detect new cases."""
