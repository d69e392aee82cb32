"""The analyses, as functions from input DataFrames to a lazy result DataFrame."""
