"""Batch jobs for the company registry, written as functions over DataFrames and tables."""
