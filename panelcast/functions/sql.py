"""Helpers for building Columns from Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.expr(quoted(name))


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased Columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]
