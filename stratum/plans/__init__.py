"""Runnable jobs: each takes a session and the folder holding the input
tables (``<name>.parquet``), plus its parameters, and returns a DataFrame."""
