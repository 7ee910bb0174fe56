"""Quote and escape arbitrary identifiers and string literals for Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for an ``IN`` list or an array."""
    return ", ".join(map(literal, values))


def columns(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
