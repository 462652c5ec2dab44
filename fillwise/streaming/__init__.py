"""Structured Streaming versions of the jobs: the same step functions, state kept by Spark."""
