"""Stretches of consecutive days: missing ones, and dry, wet and frost spells.

All work on the daily table, so a city's window holds one row per calendar day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_days(daily: DataFrame) -> DataFrame:
    """Stretches without a daily row, from each city's first date to the latest date of any city."""
    w = Window.partitionBy("city_name").orderBy("observation_date")
    latest = daily.agg(F.max("observation_date").alias("_latest"))
    days = daily.select("city_name", "observation_date", F.lead("observation_date").over(w).alias("_next"))
    gaps = days.crossJoin(F.broadcast(latest)).select(  # one row
        "city_name",
        F.date_add("observation_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("_next", 1), F.col("_latest")).alias("gap_end"),
        F.col("_next").isNull().alias("ongoing"),
    )
    days_missing = (F.datediff("gap_end", "gap_start") + 1).cast("long")
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).select(
        "city_name", "gap_start", "gap_end", days_missing.alias("days"), "ongoing")


def weather_spells(daily: DataFrame) -> DataFrame:
    """Unbroken series of dry, wet or frost days per city, ranked by length within their kind."""
    rain = F.col("total_precipitation_mm")
    kinds = F.array_compact(F.array(
        F.when(rain <= 0, F.lit("dry")).when(rain > 0, F.lit("wet")),
        F.when(F.col("min_temp_celsius") < 0, F.lit("frost")),
    ))
    days = daily.select("city_name", "observation_date", F.explode(kinds).alias("kind"))
    # Dates of one spell all lie equally far from their place in the series.
    place = F.row_number().over(Window.partitionBy("city_name", "kind").orderBy("observation_date"))
    spells = days.withColumn("_spell", F.date_sub("observation_date", place)).groupBy("city_name", "kind", "_spell").agg(
        F.min("observation_date").alias("start_date"), F.max("observation_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"))
    longest_first = Window.partitionBy("city_name", "kind").orderBy(F.col("days").desc())
    return spells.select("city_name", "kind", "start_date", "end_date", "days",
                         F.rank().over(longest_first).cast("long").alias("spell_rank"))
