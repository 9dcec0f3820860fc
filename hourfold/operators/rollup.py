"""Daily and lifetime aggregates.

Daily values are rounded means, extremes and totals of exact decimals (see
``hourfold.functions.exact``). City statistics are computed from the stored daily rows, never from
hourly rows: a city's mean is the unweighted mean of its already rounded daily means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions import exact_decimal, mean, r2
from hourfold.schemas import CITY_STATS_COLUMNS, DAILY_COLUMNS


def observation_date(col: str = "observed_at") -> Column:
    """The UTC calendar date of a zoneless timestamp."""
    return F.to_date(F.col(col))


def daily_aggregates() -> list[Column]:
    """The daily rollup's aggregate columns, in table order."""
    t = exact_decimal("temperature_celsius")
    a = exact_decimal("apparent_temperature")
    return [
        r2(F.avg(t)).alias("avg_temp_celsius"),
        r2(exact_decimal(F.max("temperature_celsius"))).alias("max_temp_celsius"),
        r2(exact_decimal(F.min("temperature_celsius"))).alias("min_temp_celsius"),
        r2(F.avg(a)).alias("avg_apparent_temp_celsius"),
        r2(exact_decimal(F.max("apparent_temperature"))).alias("max_apparent_temp_celsius"),
        r2(exact_decimal(F.min("apparent_temperature"))).alias("min_apparent_temp_celsius"),
        r2(F.avg(exact_decimal("relative_humidity_pct"))).alias("avg_relative_humidity_pct"),
        r2(F.sum(exact_decimal("precipitation_mm"))).alias("total_precipitation_mm"),
        r2(F.avg(exact_decimal("wind_speed_kmh"))).alias("avg_wind_speed_kmh"),
        F.count(F.lit(1)).cast("long").alias("hourly_readings"),
    ]


def daily_rollup(staging: DataFrame, group_extra: list[str] | None = None) -> DataFrame:
    """One row per city and UTC day. ``group_extra`` adds grouping columns ahead of the city,
    e.g. a run index when rolling up several table states at once."""
    extra = group_extra or []
    out = staging.groupBy(*extra, "city_name", observation_date().alias("observation_date")).agg(*daily_aggregates())
    return out.select(*extra, *DAILY_COLUMNS)


def city_stats(daily: DataFrame, group_extra: list[str] | None = None) -> DataFrame:
    """Lifetime statistics per city from its daily rows."""
    extra = group_extra or []
    out = daily.groupBy(*extra, "city_name").agg(
        F.count_distinct("observation_date").cast("long").alias("days_tracked"),
        F.min("observation_date").alias("tracking_start_date"),
        F.max("observation_date").alias("tracking_end_date"),
        r2(mean("avg_temp_celsius")).alias("avg_temp_celsius"),
        F.max("max_temp_celsius").alias("all_time_max_temp_celsius"),
        F.min("min_temp_celsius").alias("all_time_min_temp_celsius"),
        r2(F.max("max_temp_celsius") - F.min("min_temp_celsius")).alias("temp_range_celsius"),
        r2(mean("avg_apparent_temp_celsius")).alias("avg_apparent_temp_celsius"),
        F.max("max_apparent_temp_celsius").alias("all_time_max_apparent_temp_celsius"),
        F.min("min_apparent_temp_celsius").alias("all_time_min_apparent_temp_celsius"),
        r2(mean("avg_relative_humidity_pct")).alias("avg_relative_humidity_pct"),
        r2(F.sum("total_precipitation_mm")).alias("total_precipitation_mm"),
        r2(mean("avg_wind_speed_kmh")).alias("avg_wind_speed_kmh"),
    )
    return out.select(*extra, *CITY_STATS_COLUMNS)


def tracking_span(daily: DataFrame) -> DataFrame:
    """Distinct days tracked and first and last tracked date per city; gaps are allowed."""
    return daily.groupBy("city_name").agg(
        F.count_distinct("observation_date").cast("long").alias("days_tracked"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )
