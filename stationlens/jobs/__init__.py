"""Batch jobs that take DataFrames and an output directory. All jobs are safe to rerun."""
