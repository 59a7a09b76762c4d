"""Batch jobs for consumer events, implemented as functions over DataFrames and tables."""
