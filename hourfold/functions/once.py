"""Evaluating an expensive per-row expression exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, computed once per row.

    The optimizer inlines a projected expression into every filter and projection that uses it,
    so a JSON decode referenced by a status, six arrays and a filter would run many times per row.
    Producing the value through a generator (one element per row, NULLs kept) makes downstream
    operators read the stored value instead.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
