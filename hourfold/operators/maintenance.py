"""Keyed maintenance of stored tables: high-water marks, lookbacks, replace-by-key, load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions import ntz_literal


def latest(df: DataFrame, column: str):
    """The table's greatest value of ``column``; None for an empty table."""
    return df.agg(F.max(column)).first()[0]


def past_mark(source: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after the high-water mark; everything when there is no mark yet."""
    if mark is None:
        return source
    lit = ntz_literal(mark) if isinstance(mark, dt.datetime) else F.lit(mark)
    return source.where(F.col(column) > lit)


def lookback_start(latest_date: dt.date | None, days: int = 1) -> dt.date | None:
    return None if latest_date is None else latest_date - dt.timedelta(days=days)


def replace_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch."""
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*batch.columns).unionByName(batch)


def stamp_load_time(batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stamp every row of a load with the load's time, changed or not."""
    return batch.withColumn("ingested_at", ntz_literal(run_ts))
