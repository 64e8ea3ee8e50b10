"""Batch analytics over the full history. Each function takes typed DataFrames and returns a DataFrame."""
