"""Requests planned from the location list, answered from the recorded attempts and responses.

The log of past requests stands in for the API: each request gets the recorded status codes in order, as
it would have seen them, under the same retry rule as the live fetcher. All of it is joins and array functions, so
a year of requests is answered as one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.sources.fetch import RetryPolicy
from hourfold.sources.payloads import is_json_object

MAX_ATTEMPTS = RetryPolicy().max_attempts
OK, RATE_LIMITED = 200, 429
CALL_COLUMNS = ["attempt_no", "attempt_id", "started_at", "status_code", "elapsed_ms", "error"]


def recorded_calls(attempts: DataFrame) -> DataFrame:
    """Per fetch its attempts in order; a log line delivered twice counts once. A fetch has a handful of them."""
    lines = attempts.dropDuplicates(["attempt_id"])
    return lines.groupBy("fetch_id").agg(F.sort_array(F.collect_list(F.struct(*CALL_COLUMNS))).alias("calls"))


def landed_responses(plan: DataFrame, fetches: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per request of a planned location and recorded fetch, with the calls made and the body if one arrived.

    Anything but a 200 with one JSON object as its body is tried again. A request fails, with a NULL body,
    after five attempts or when the recorded ones run out. City and coordinates are the location's.
    """
    recorded = fetches.select("fetch_id", "run_id", "location_id", "requested_at", "body")
    asked = recorded.join(plan.drop("hourly", "timezone"), "location_id").join(recorded_calls(attempts), "fetch_id", "left")
    tried = F.slice(F.coalesce("calls", F.array().cast(asked.schema["calls"].dataType)), 1, MAX_ATTEMPTS)
    answered = F.array_position(F.transform(tried, lambda c: F.coalesce(c["status_code"] == OK, F.lit(False))), True)
    usable = asked.select("*", tried.alias("_tried"), F.when(is_json_object(F.col("body")), answered).otherwise(0).alias("_answer"))
    made = F.when(F.col("_answer") > 0, F.slice("_tried", F.lit(1), F.col("_answer").cast("int"))).otherwise(F.col("_tried"))
    landed = usable.withColumn("calls", made)
    return landed.select(
        "fetch_id", "run_id", "location_id", "city_name", "latitude", "longitude", "past_days", "forecast_days", "requested_at",
        F.get("calls", F.size("calls") - 1)["status_code"].alias("status_code"),
        F.size("calls").cast("long").alias("attempts"),
        F.size(F.filter("calls", lambda c: c["status_code"] == RATE_LIMITED)).cast("long").alias("rate_limited"),
        F.when(F.col("_answer") > 0, F.col("body")).alias("body"), "calls")


def attempt_log(landed: DataFrame) -> DataFrame:
    """One row per attempt that was made."""
    return landed.select("fetch_id", "run_id", "city_name", F.explode("calls").alias("_call")).select(
        "fetch_id", "run_id", "city_name", "_call.*")
