"""Composed jobs and the named queries. Each query is a function of
(SparkSession, data folder) that reads the raw tables and returns a DataFrame."""
