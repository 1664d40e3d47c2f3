"""Readers for exports, and storage for snapshots, results and incrementally updated tables.

All data is stored as plain Parquet in write-once directories. A rerun supersedes earlier output
without deleting it, so an interrupted job cannot corrupt the data visible to readers.
"""
