"""Incremental and streaming versions of the jobs."""
