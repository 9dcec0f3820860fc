"""What changed in the raw table batch by batch, and how each city's months compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.functions import mean, r2
from hourfold.operators.upsert import SOURCE_BATCH
from hourfold.schemas import MEASURES


def raw_changes(versions: DataFrame) -> DataFrame:
    """Every hour that a batch added or gave another value, with the names of the measures that differ.

    versions: the row each key had after each of its batches, and its legacy row if any. A key's window
    holds the batches that resent one hour. NULL equals NULL and NaN equals NaN.
    """
    w = Window.partitionBy("city_name", "_date", "observed_at").orderBy("src", "t", "b")
    rows = versions.withColumn("_before", F.lag(F.struct(*MEASURES)).over(w)).where(F.col("src") == SOURCE_BATCH)
    new = F.col("_before").isNull()
    differing = F.array_compact(F.array(*[F.when(new | ~F.col(m).eqNullSafe(F.col(f"_before.{m}")), F.lit(m)) for m in MEASURES]))
    changed = rows.withColumn("changed", differing).where(F.size("changed") > 0)
    return changed.select(F.col("b").alias("batch_id"), "city_name", "observed_at", F.col("t").alias("ingested_at"),
                          F.when(new, "insert").otherwise("update").alias("change"), "changed", *MEASURES)


def monthly_report(daily: DataFrame) -> DataFrame:
    """Each city's months: mean temperature against the month before and the other cities, extremes, rain, missing days."""
    day = F.col("observation_date")
    hottest = F.when(F.col("max_temp_celsius").isNotNull(), F.struct(-F.col("max_temp_celsius"), day.alias("day")))
    coldest = F.when(F.col("min_temp_celsius").isNotNull(), F.struct("min_temp_celsius", day.alias("day")))
    months = daily.groupBy("city_name", F.trunc("observation_date", "month").alias("month")).agg(
        F.count("*").alias("days"), r2(mean("avg_temp_celsius")).alias("avg_temp_celsius"),
        F.max("max_temp_celsius").alias("max_temp_celsius"), F.min(hottest)["day"].alias("hottest_date"),
        F.min("min_temp_celsius").alias("min_temp_celsius"), F.min(coldest)["day"].alias("coldest_date"),
        r2(F.sum("total_precipitation_mm")).alias("total_precipitation_mm"), F.count_if(F.col("total_precipitation_mm") > 0).alias("wet_days"))
    own = Window.partitionBy("city_name").orderBy("month")
    follows = F.lag("month").over(own) == F.add_months("month", -1)
    change = F.when(follows, r2(F.col("avg_temp_celsius") - F.lag("avg_temp_celsius").over(own)))
    warmest = F.rank().over(Window.partitionBy("month").orderBy(F.col("avg_temp_celsius").desc_nulls_last()))
    return months.select(
        "city_name", "month", "days", (F.day(F.last_day("month")) - F.col("days")).alias("missing_days"), "avg_temp_celsius",
        change.alias("change_celsius"), F.when(F.col("avg_temp_celsius").isNotNull(), warmest).cast("long").alias("warmth_rank"),
        "max_temp_celsius", "hottest_date", "min_temp_celsius", "coldest_date", "total_precipitation_mm", "wet_days")
