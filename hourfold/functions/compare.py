"""Null-safe comparison of several columns at once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_equal_null_safe(left: list[Column], right: list[Column]) -> Column:
    """True when every pair of columns is equal, NULL matching NULL."""
    return F.struct(*left).eqNullSafe(F.struct(*right))
