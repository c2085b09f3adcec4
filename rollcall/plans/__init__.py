"""The jobs as functions from snapshot DataFrames to output DataFrames, with DuckDB statements of the same rules."""
