"""Row-level diagnostic views for tracing a finding to its root cause.

Each view exposes an intermediate stage of the checks: how a value is parsed, which rows a rule
selects, or how records match across feeds.
"""
