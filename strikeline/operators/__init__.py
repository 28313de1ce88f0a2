"""Lazy transformations used to build the jobs. Each takes DataFrames and returns a DataFrame."""
