"""Spark ML models that propose data corrections and flag high-risk steps."""
