"""The queries, as functions from DataFrames to DataFrames."""
