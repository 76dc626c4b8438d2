"""Flows and named jobs: each job takes (spark, data_dir) and returns a DataFrame."""
