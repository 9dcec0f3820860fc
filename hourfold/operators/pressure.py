"""Request concurrency and rate limits, from the attempt log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.functions import micros_between, ntz_literal
from hourfold.operators.audit import RATE_LIMITED, TIMEOUT_SECONDS, distinct_attempts

_MINUTE = 2 * 60_000_000


def rate_limit_pressure(fetches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run and hour of day: attempts, rate-limited ones, and the most in progress at once.

    Attempts without a recorded duration count as lasting for the request timeout. Starts and ends
    are summed per minute first, so that no window holds more than a minute's events or a run's minutes.
    """
    micros = micros_between(ntz_literal(dt.datetime(1970, 1, 1)), F.col("started_at"))
    lasted = F.coalesce(F.col("elapsed_ms").cast("long") * 1000, F.lit(TIMEOUT_SECONDS * 1_000_000))
    log = distinct_attempts(attempts).join(fetches.select("fetch_id", "run_id"), "fetch_id").select(
        "run_id", F.hour("started_at").alias("hour_of_day"), (F.col("status_code") == RATE_LIMITED).alias("limited"),
        # Times are doubled, and ends are one later: an attempt that ends as another starts still counts.
        F.explode(F.array(F.struct((micros * 2).alias("at"), F.lit(1).alias("step")),
                          F.struct(((micros + lasted) * 2 + 1).alias("at"), F.lit(-1).alias("step")))).alias("_event"),
    ).select("run_id", "hour_of_day", "limited", "_event.*").withColumn("minute", F.floor(F.col("at") / _MINUTE))
    earlier = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = log.groupBy("run_id", "minute").agg(F.sum("step").alias("net")).select(
        "run_id", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("run_id", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = log.withColumn("running", F.sum("step").over(within)).join(minutes, ["run_id", "minute"])
    hours = running.where("step = 1").groupBy("run_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.coalesce("limited", F.lit(False))).alias("rate_limited"),
        F.max(F.col("before") + F.col("running")).alias("peak_in_flight"))
    return hours.select("run_id", "hour_of_day", "attempts", "rate_limited",
                        (F.col("rate_limited") / F.col("attempts")).alias("limited_share"), "peak_in_flight")
