"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(col_name: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.expr(f"try_cast({col_name} AS date)")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(truncate_to_day(col_name), "month")
