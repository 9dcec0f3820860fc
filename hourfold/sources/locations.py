"""The tracked-location list and the forecast requests planned from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.schemas import HOURLY_VARIABLES

MAX_NAME_CHARS = 100  # the raw table's city_name is VARCHAR(100)
DEFAULT_PAST_DAYS = 7
FORECAST_DAYS = 1


def location_problem(df: DataFrame) -> "F.Column":
    """The first reason the raw table would refuse the location, or NULL."""
    return (
        F.when(F.char_length("city_name") > MAX_NAME_CHARS, F.lit("name_too_long"))
        .when(~F.col("latitude").between(-90.0, 90.0), F.lit("latitude_out_of_range"))
        .when(~F.col("longitude").between(-180.0, 180.0), F.lit("longitude_out_of_range"))
    )


def tracked_locations(locations: DataFrame) -> DataFrame:
    """Every location row with its problem; names are kept exactly, case and spaces included."""
    return locations.select(
        "location_id", "city_name", "latitude", "longitude", "past_days",
        location_problem(locations).alias("problem"),
    )


def request_plan(locations: DataFrame, default_past_days: int = DEFAULT_PAST_DAYS) -> DataFrame:
    """One forecast request per usable location: coordinates, hourly variables and window."""
    tracked = tracked_locations(locations)
    return tracked.where(F.col("problem").isNull()).select(
        "location_id",
        "city_name",
        "latitude",
        "longitude",
        F.lit(",".join(HOURLY_VARIABLES)).alias("hourly"),
        F.coalesce(F.col("past_days"), F.lit(default_past_days)).cast("int").alias("past_days"),
        F.lit(FORECAST_DAYS).cast("int").alias("forecast_days"),
        F.lit("UTC").alias("timezone"),
    )
