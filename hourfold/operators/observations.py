"""Typed observation records from landed responses, with failures isolated per fetch.

A fetch fails as a whole when its request failed, its body is not JSON, or one kept hour has a bad
timestamp; other fetches load regardless. All three tests are evaluated inside the response row,
so isolating failures needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions import parse_iso_minute
from hourfold.functions.once import evaluate_once
from hourfold.sources.payloads import bad_timestamp_count, unzip_hourly

FAILURE_REASONS = ["request_failed", "corrupt_body", "bad_timestamp"]


def with_failure(parsed: DataFrame) -> DataFrame:
    """Add ``failure`` (the first reason that applies, or NULL) and ``bad_rows``."""
    bad = F.coalesce(bad_timestamp_count(parsed), F.lit(0).cast("long"))
    reason = (
        F.when(F.col("status") == "no_body", F.lit("request_failed"))
        .when(F.col("status") == "corrupt", F.lit("corrupt_body"))
        .when(F.col("_bad") > 0, F.lit("bad_timestamp"))
    )
    return evaluate_once(parsed, "_bad", bad).withColumn("failure", reason).withColumn(
        "bad_rows", F.when(F.col("failure") == "bad_timestamp", F.col("_bad")).otherwise(F.lit(0)).cast("long")
    ).drop("_bad")


def isolate_failures(parsed: DataFrame) -> DataFrame:
    """One row per failed fetch with its reason and, for bad timestamps, the offending hours."""
    return with_failure(parsed).where(F.col("failure").isNotNull()).select(
        "fetch_id", "city_name", F.col("failure").alias("reason"), "bad_rows"
    )


def observation_records(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Observation rows of the fetches that did not fail, with the ingest defaults applied.

    Hours without a temperature are dropped. Feels-like falls back to the temperature when it is
    NULL or exactly 0.0; humidity, precipitation and wind fall back to 0.0.
    """
    carry = carry or []
    flagged = with_failure(parsed)
    good = flagged.where((F.col("status") == "parsed") & F.col("failure").isNull())
    hours = unzip_hourly(good, carry=["city_name", "latitude", "longitude", *carry])
    hours = hours.where(F.col("temperature_2m").isNotNull())
    apparent = F.col("apparent_temperature")
    return hours.select(
        "fetch_id",
        *carry,
        "hour_index",
        "city_name",
        "latitude",
        "longitude",
        parse_iso_minute(F.col("time_text")).alias("observed_at"),
        F.col("temperature_2m").alias("temperature_celsius"),
        F.when(apparent.isNull() | (apparent == 0.0), F.col("temperature_2m")).otherwise(apparent).alias("apparent_temperature"),
        F.coalesce("relative_humidity_2m", F.lit(0.0)).alias("relative_humidity_pct"),
        F.coalesce("precipitation", F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce("wind_speed_10m", F.lit(0.0)).alias("wind_speed_kmh"),
    )
