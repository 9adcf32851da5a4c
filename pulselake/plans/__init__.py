"""Whole jobs: each takes a Spark session and the base folder of the raw
tables and returns the job's result as a DataFrame."""
