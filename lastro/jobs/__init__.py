"""Batch jobs that apply operators to DataFrames and write the results to a warehouse."""
