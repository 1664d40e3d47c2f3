"""Row-level expressions that use only built-in Spark functions.

Helpers for the library's internal columns take and return Spark SQL expression strings. Helpers
that handle user-supplied column names or values take and return Columns.
"""
