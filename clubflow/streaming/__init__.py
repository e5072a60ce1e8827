"""Streaming and incremental variants of the jobs."""
