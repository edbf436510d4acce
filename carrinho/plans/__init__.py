"""Retail jobs: each takes DataFrames (or a session and a data folder) and returns a DataFrame."""
