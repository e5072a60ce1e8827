"""Cleaning, enrichment, validation and profiling of referral-programme exports on Spark."""

__version__ = "0.1.0"
