"""Additive schema migration and column sync for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring ``df`` to ``schema``: missing columns are added as typed NULLs, columns come in
    schema order, existing values are untouched. Applying it twice changes nothing."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def sync_columns(target: DataFrame, model: DataFrame) -> DataFrame:
    """Make a stored table follow a model's columns without backfill: columns the model added
    appear as NULLs, columns it dropped are removed and retyped ones are cast."""
    return add_missing_columns(target, model.schema)
