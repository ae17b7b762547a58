"""Data quality jobs: row counts, constraint checks and profiling."""
