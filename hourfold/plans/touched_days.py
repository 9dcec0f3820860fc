"""Bringing stored tables up to date where something changed, and nowhere else.

Staging is replaced by key, and daily by city-day. Only the date partitions that hold changes are read
and written, so the work grows with the changes, not with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourfold.operators.rollup import daily_rollup, observation_date
from hourfold.operators.staging import staging_rows
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import DAILY_COLUMNS, DAY_KEY, KEY, RAW_COLUMNS, STAGING_COLUMNS

PART = "observation_date"


def dates_of(frame: DataFrame) -> list:
    """The distinct observation dates of a change; bounded by the calendar it spans."""
    return [r[0] for r in frame.select(PART).distinct().collect()]


def rows_of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``, a stored table. Rows of other days are passed over before any move."""
    dates = dates_of(keys.select(observation_date().alias(PART)))
    return rows.where(observation_date().isin(dates)).join(keys, KEY, "left_semi")


def recompute_days(wh: Warehouse, touched: DataFrame) -> DataFrame:
    """Recompute the daily rows of the touched (city_name, observation_date) from staging.

    Other city-days of the same dates are copied as they are; city-days without staged rows disappear.
    """
    dates = dates_of(touched)
    if not dates:
        return wh.read("daily", DAILY_COLUMNS)
    staged = wh.read("staging", partitions=dates).join(touched, DAY_KEY, "left_semi").select(*STAGING_COLUMNS)
    kept = wh.read("daily", DAILY_COLUMNS, dates).join(touched, DAY_KEY, "left_anti").select(*DAILY_COLUMNS)
    daily = wh.replace_partitions(kept.unionByName(daily_rollup(staged)), "daily", [PART], touched=dates, cluster_by=["city_name"])
    return daily.select(*DAILY_COLUMNS)


def replace_raw_rows(wh: Warehouse, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Put ``rows`` in place of the raw rows of ``keys``, then bring staging and daily up to date.

    keys: distinct city_name and observed_at, as a stored table. A key without a row in ``rows`` disappears.
    Returns the daily table.
    """
    touched = wh.save(keys.select("city_name", observation_date().alias(PART)).distinct(), "touched_days")
    dates = dates_of(touched)
    if dates:
        fresh = wh.save(rows.select(*RAW_COLUMNS).withColumn(PART, observation_date()), "replaced_rows")
        staged = staging_rows(fresh).withColumn(PART, observation_date())
        for name, new in (("raw", fresh), ("staging", staged)):
            kept = wh.read(name, partitions=dates).join(keys, KEY, "left_anti").select(*new.columns)
            wh.replace_partitions(kept.unionByName(new), name, [PART], touched=dates, cluster_by=KEY)
    return recompute_days(wh, touched)
