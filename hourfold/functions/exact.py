"""Exact decimal rounding.

Measures are doubles. Rounding a double mean to two places directly disagrees with decimal
rounding whenever binary noise sits next to a tie (a mean of 0.125 stored as 0.12499999...). The
library therefore converts every double to the exact decimal of its shortest text form, aggregates
in decimal arithmetic, and rounds once, halves away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Working precision: 18 integer and 20 fractional digits, enough for every digit of doubles from 0.001
# up. Sums and means of many readings are carried at the same scale until the final rounding.
WORK = T.DecimalType(38, 20)
OUT = T.DecimalType(18, 2)


def exact_decimal(col: Column | str) -> Column:
    """The exact decimal of a double's shortest text form; NaN and infinities become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(WORK)


def mean(col: Column | str) -> Column:
    """The mean of a decimal column, carried far enough that only the final rounding decides its digits.

    Spark's own mean of a DECIMAL(18,2) is already rounded to six places.
    """
    return F.avg((F.col(col) if isinstance(col, str) else col).cast(T.DecimalType(30, 14)))


def r2(col: Column) -> Column:
    """Round a decimal to two places, halves away from zero, as DECIMAL(18,2)."""
    return F.round(col, 2).try_cast(OUT)
