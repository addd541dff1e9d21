"""Reusable operators from DataFrames to DataFrames: loading, merges, change capture, history and layout."""
