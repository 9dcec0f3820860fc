"""Loads that went astray: for retired locations, too late for the daily table, or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.schemas import KEY


def _late_readings(locations: DataFrame, readings: DataFrame, place: list[str]) -> DataFrame:
    """Per location: its readings loaded after all locations at the same place had retired."""
    retired = locations.groupBy(*place).agg(
        F.max("retired_at").alias("_gone"), F.count_if(F.col("retired_at").isNull()).alias("_tracked")).where("_tracked = 0")
    late = readings.join(retired, place).where(F.col("_gone") < F.col("ingested_at")).dropDuplicates(["reading_id"])
    counts = late.groupBy(*place).agg(F.count(F.lit(1)).alias("late_readings"), F.max("ingested_at").alias("last_load"))
    return locations.join(counts, place).select("location_id", F.lit(0).alias("late_fetches"), "late_readings", "last_load")


def retired_location_loads(locations: DataFrame, fetches: DataFrame, readings: DataFrame) -> DataFrame:
    """Retired locations still requested or loaded afterwards.

    Readings name no location: they belong to all with their city name and coordinates (without a
    latitude: with their longitude), and are late only if every one of these had retired.
    """
    retired = locations.where("retired_at is not null").select("location_id", "city_name", "retired_at")
    rows = readings.select("reading_id", "city_name", "latitude", "longitude", "ingested_at")
    requested = fetches.join(retired.drop("city_name"), "location_id").where(F.col("requested_at") > F.col("retired_at"))
    late = requested.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("late_fetches"), F.lit(0).alias("late_readings"), F.max("requested_at").alias("last_load"))
    late = late.unionByName(_late_readings(locations, rows, ["city_name", "latitude", "longitude"]))
    late = late.unionByName(_late_readings(locations, rows.where("latitude is null").drop("latitude"), ["city_name", "longitude"]))
    totals = late.groupBy("location_id").agg(
        F.sum("late_fetches").alias("late_fetches"), F.sum("late_readings").alias("late_readings"), F.max("last_load").alias("last_load"))
    return retired.join(totals, "location_id").select(
        "location_id", "city_name", "retired_at", "late_fetches", "late_readings", "last_load")


def unloaded_fetches(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Responses with hours that the raw table lacks or holds from an earlier load.

    records: observation records with run_id and requested_at.
    """
    hours = records.select("fetch_id", "run_id", "requested_at", *KEY).distinct()
    found = hours.join(raw.select(*KEY, F.col("ingested_at").alias("_loaded")), KEY, "left")
    counts = found.groupBy("fetch_id", "run_id", "city_name", "requested_at").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("_loaded").isNull()).alias("missing_hours"),
        F.count_if(F.coalesce(F.col("_loaded") < F.col("requested_at"), F.lit(False))).alias("outdated_hours"))
    return counts.where("missing_hours + outdated_hours > 0")


def late_batch_effect(accepted: DataFrame, run_info: DataFrame) -> DataFrame:
    """Per load run: hours loaded too late for the daily lookback, and the next run that rebuilds daily.

    run_info has one row per run, as the replay gives it.
    """
    order = Window.orderBy("run")
    runs = run_info.select(
        "run", "run_id", "finished_at", "lookback_start", "full_build", F.lag("finished_at").over(order).alias("_after"),
        F.first(F.when(F.col("full_build"), F.col("run_id")), ignorenulls=True).over(
            order.rowsBetween(1, Window.unboundedFollowing)).alias("next_full_run"))
    # Runs are looked up by the days on which their batches were loaded. The schedule is small and is sent to the
    # readings, which stay in place. What was loaded before the first run finished counts for that day.
    first_day = F.to_date(run_info.agg(F.min("finished_at")).scalar())
    taken = runs.withColumn("_day", F.explode(F.sequence(F.to_date(F.coalesce("_after", "finished_at")), F.to_date("finished_at"))))
    in_run = (F.col("_day") == F.greatest(F.to_date("ingested_at"), first_day)) & (F.col("ingested_at") <= F.col("finished_at")) & (
        F.col("_after").isNull() | (F.col("ingested_at") > F.col("_after")))
    late = ~F.col("full_build") & (F.to_date("observed_at") < F.col("lookback_start"))
    hours = accepted.select("ingested_at", "batch_id", *KEY).join(F.broadcast(taken), in_run).select(
        "run", "batch_id", *KEY, F.coalesce(late, F.lit(False)).alias("late"))
    batches = hours.groupBy("run", "batch_id").agg(F.max("late").alias("some"), F.min("late").alias("all")).groupBy("run").agg(
        F.count_if("some").alias("late_batches"), F.count_if("all").alias("wholly_late_batches"))
    cities = hours.where("late").select("run", *KEY).distinct().groupBy("run", "city_name").agg(F.count(F.lit(1)).alias("n"))
    missed = cities.groupBy("run").agg(F.sum("n").alias("late_hours"), F.count(F.lit(1)).alias("late_cities"))
    out = runs.join(batches, "run", "left").join(missed, "run", "left").fillna(
        0, ["late_batches", "wholly_late_batches", "late_hours", "late_cities"])
    return out.select("run_id", "finished_at", "lookback_start", "late_batches", "wholly_late_batches", "late_hours",
                      "late_cities", "next_full_run")
