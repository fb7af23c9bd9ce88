"""Transformations shared across jobs. Each takes DataFrames and returns a DataFrame."""
