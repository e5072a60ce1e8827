"""Readers and writers for the raw exports and job outputs."""
