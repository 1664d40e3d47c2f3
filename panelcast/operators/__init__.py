"""Relational building blocks: functions from DataFrames to DataFrames, with no Python tasks."""
