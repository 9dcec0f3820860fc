"""Cleaning the raw table into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.schemas import STAGING_COLUMNS


def staging_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a temperature, the id renamed to observation_id and missing measures filled.

    Feels-like falls back to the temperature only when NULL (a real 0.0 is kept); humidity,
    precipitation and wind fall back to 0.0. NaN is a value, not a NULL, and is kept. No range
    checks happen here; the data checks report them.
    """
    kept = raw.where(F.col("observed_at").isNotNull() & F.col("temperature_celsius").isNotNull())
    return kept.select(
        F.col("id").alias("observation_id"),
        "city_name",
        "latitude",
        "longitude",
        F.col("observed_at").cast("timestamp_ntz").alias("observed_at"),
        "temperature_celsius",
        F.coalesce("apparent_temperature", "temperature_celsius").alias("apparent_temperature"),
        F.coalesce("relative_humidity_pct", F.lit(0.0)).alias("relative_humidity_pct"),
        F.coalesce("precipitation_mm", F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce("wind_speed_kmh", F.lit(0.0)).alias("wind_speed_kmh"),
        "ingested_at",
    ).select(*STAGING_COLUMNS)
