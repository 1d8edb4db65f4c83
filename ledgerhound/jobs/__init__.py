"""Batch jobs that take DataFrames and write reports to an output directory."""
