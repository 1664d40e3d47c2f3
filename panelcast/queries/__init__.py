"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, sf_dir)``.

Companion ``*_sql`` modules hold reference queries in plain DuckDB SQL that compute the same
results by brute force over daily rows. The tests compare the two implementations.
"""
