"""Ranking days within their city and keeping the extreme ones.

All five rankings share one partitioning (the city), so Spark plans a single exchange followed by
one sort per ordering. A city holds at most one daily row per calendar day, which bounds every
window partition by the length of the tracked period, however many hourly rows the city has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.schemas import EXTREME_DAYS_COLUMNS, RANK_COLUMNS

TOP_K = 5

# Rank name -> (daily column, descending). NULLs rank before every value in descending orders and
# after every value in the ascending one.
RANKINGS = {
    "hottest_rank": ("max_temp_celsius", True),
    "coldest_rank": ("min_temp_celsius", False),
    "wettest_rank": ("total_precipitation_mm", True),
    "most_humid_rank": ("avg_relative_humidity_pct", True),
    "windiest_rank": ("avg_wind_speed_kmh", True),
}


def with_day_ranks(daily: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add the five RANK() columns: ties share a rank and leave gaps."""
    by = (partition or []) + ["city_name"]
    ranks = {}
    for name, (col, descending) in RANKINGS.items():
        order = F.col(col).desc_nulls_first() if descending else F.col(col).asc_nulls_last()
        ranks[name] = F.rank().over(Window.partitionBy(*by).orderBy(order)).cast("long")
    return daily.withColumns(ranks)


def day_ranks(daily: DataFrame) -> DataFrame:
    return with_day_ranks(daily).select("city_name", "observation_date", *RANK_COLUMNS)


def extreme_days(daily: DataFrame, k: int = TOP_K, partition: list[str] | None = None) -> DataFrame:
    """Days in the top ``k``, with ties, of any ranking; one row per kept day."""
    ranked = with_day_ranks(daily, partition)
    best = F.least(*[F.col(c) for c in RANK_COLUMNS])
    kept = ranked.where(best <= k).withColumn("is_notable_day", best <= k)
    return kept.select(*(partition or []), *EXTREME_DAYS_COLUMNS)
