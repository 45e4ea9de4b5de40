"""Aggregations for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum of ``amount``. Nulls count as 0, and empty input sums to 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
