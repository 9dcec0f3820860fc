"""Audit tables over the ingest logs and the raw table.

Log tables may repeat a line verbatim (same attempt_id or reading_id). Repeats are removed with an
aggregate, so copies of a hot line collapse map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.functions import micros_between
from hourfold.operators.observations import with_failure
from hourfold.schemas import KEY, MEASURES
from hourfold.sources.payloads import zipped_hours

MAX_ATTEMPTS = 5
RATE_LIMITED = 429
OK = 200
TIMEOUT_SECONDS = 30
# Exponential backoff between attempts: 2**(n-2) seconds before attempt n, clamped to [1, 60].
BACKOFF_MIN_SECONDS = 1
BACKOFF_MAX_SECONDS = 60


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["attempt_id"])


def attempts_per_fetch(attempts: DataFrame) -> DataFrame:
    """Per fetch: attempts, rate limits, final status and whether retries kept the policy."""
    a = distinct_attempts(attempts)
    per = a.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status_code") == RATE_LIMITED).alias("rate_limited"),
        F.max(F.struct("attempt_no", "status_code")).alias("_last"),
        F.min("attempt_no").alias("_min_no"),
        F.count_distinct("attempt_no").alias("_distinct_no"),
        F.count_if(F.col("status_code") == OK).alias("_oks"),
    )
    last_status = F.col("_last.status_code")
    early_ok = F.col("_oks") - F.when(last_status == OK, 1).otherwise(0)
    policy = (
        F.col("attempts").between(1, MAX_ATTEMPTS)
        & (F.col("_min_no") == 1)
        & (F.col("_last.attempt_no") == F.col("attempts"))
        & (F.col("_distinct_no") == F.col("attempts"))
        & (early_ok == 0)
    )
    return per.select(
        "fetch_id",
        F.col("attempts").cast("long"),
        F.col("rate_limited").cast("long"),
        last_status.cast("int").alias("last_status"),
        policy.alias("policy_ok"),
    )


def fetch_outcomes(fetches: DataFrame, attempts: DataFrame) -> DataFrame:
    per = attempts_per_fetch(attempts)
    out = fetches.select("fetch_id", "city_name").join(per, "fetch_id", "left")
    return out.select(
        "fetch_id",
        "city_name",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("rate_limited", F.lit(0)).cast("long").alias("rate_limited"),
        "last_status",
        F.coalesce(F.col("last_status") == OK, F.lit(False)).alias("succeeded"),
        F.coalesce("policy_ok", F.lit(False)).alias("policy_ok"),
    )


def backoff_audit(attempts: DataFrame) -> DataFrame:
    """Each retry with the gap since the previous attempt ended and the wait the policy asks."""
    a = distinct_attempts(attempts)
    prev = a.groupBy("fetch_id", (F.col("attempt_no") + 1).alias("attempt_no")).agg(
        F.max(F.struct("started_at", "attempt_id", "elapsed_ms")).alias("_p"))
    cur = a.where(F.col("attempt_no") > 1).select("attempt_id", "fetch_id", "attempt_no", "started_at")
    j = cur.join(prev, ["fetch_id", "attempt_no"], "left")
    elapsed_us = F.coalesce(F.col("_p.elapsed_ms").cast("long") * 1000, F.lit(TIMEOUT_SECONDS * 1_000_000))
    gap = (micros_between(F.col("_p.started_at"), F.col("started_at")) - elapsed_us) / 1e6
    expected = F.least(F.lit(float(BACKOFF_MAX_SECONDS)),
                       F.greatest(F.lit(float(BACKOFF_MIN_SECONDS)), F.pow(F.lit(2.0), F.col("attempt_no") - 2)))
    has_prev = F.col("_p").isNotNull()
    return j.select(
        "attempt_id",
        "fetch_id",
        F.col("attempt_no").cast("int"),
        F.when(has_prev, gap.cast("double")).alias("gap_seconds"),
        F.when(has_prev, expected).alias("expected_wait"),
        F.when(has_prev, gap >= expected).alias("wait_ok"),
    )


def fetch_facts(parsed: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per fetch: attempts, rate limits, failure flag and observation count.

    Observations are counted inside the response row (hours with a temperature in fetches that did
    not fail), so no hourly rows are materialised for the metrics.
    """
    flagged = with_failure(parsed)
    kept_hours = F.aggregate(
        zipped_hours(flagged), F.lit(0).cast("long"),
        lambda acc, h: acc + F.when(h["temperature_2m"].isNotNull(), 1).otherwise(0).cast("long"))
    loads = (F.col("status") == "parsed") & F.col("failure").isNull()
    facts = flagged.select(
        "fetch_id", "run_id", "city_name",
        F.col("failure").isNotNull().cast("long").alias("failed"),
        F.when(loads, F.coalesce(kept_hours, F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")).alias("observations"),
    )
    per = attempts_per_fetch(attempts).select("fetch_id", "attempts", "rate_limited")
    return facts.join(per, "fetch_id", "left").fillna(0, ["attempts", "rate_limited"])


def ingest_metrics(facts: DataFrame) -> DataFrame:
    """Per city plus one total row (city_name NULL), via a rollup grouping set."""
    out = facts.rollup("city_name").agg(
        F.sum("attempts").alias("requests"),
        F.sum("rate_limited").alias("rate_limited"),
        F.sum("failed").alias("failed_fetches"),
        F.sum("observations").alias("observations"),
        F.grouping_id().cast("int").alias("_g"),
    )
    # Without facts a rollup has no total; a total of zeros changes no other result.
    zero = facts.sparkSession.range(1).select(F.lit(None).cast("string").alias("city_name"), *[F.lit(0).alias(c) for c in out.columns[1:5]], F.lit(1).alias("_g"))
    out = out.unionByName(zero).groupBy("city_name", "_g").agg(*[F.sum(c).alias(c) for c in out.columns[1:5]])
    return out.select(
        F.when(F.col("_g") == 0, F.col("city_name")).alias("city_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["requests", "rate_limited", "failed_fetches", "observations"]],
    )


def ingest_metrics_by_run(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("attempts").alias("requests"),
        F.sum("rate_limited").alias("rate_limited"),
        F.sum("failed").alias("failed_fetches"),
        F.sum("observations").alias("observations"),
    )
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ["fetches", "requests", "rate_limited", "failed_fetches", "observations"]])


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    out = readings.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("batch_id").alias("batch_id"), F.min("city_name").alias("city_name"))
    return out.where(F.col("copies") >= 2).select("reading_id", "batch_id", "city_name", F.col("copies").cast("long"))


def batch_key_conflicts(readings: DataFrame) -> DataFrame:
    """Keys sent under two or more log lines in one batch. Verbatim repeats of a line count once
    (they cannot change the minimum or maximum of the measures either). A batch is one city's load and is
    looked at in one place."""
    values = F.struct(*MEASURES)
    out = readings.repartition("batch_id").groupBy("batch_id", *KEY).agg(
        F.count_distinct("reading_id").alias("copies"),
        F.max("reading_id").alias("kept_reading_id"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return out.where(F.col("copies") >= 2).select(
        "batch_id", *KEY, F.col("copies").cast("long"), "kept_reading_id",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ"),
    )


def freshness_by_city(raw: DataFrame) -> DataFrame:
    out = raw.groupBy("city_name").agg(
        F.max("observed_at").alias("latest_observed_at"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.count_if(F.col("observed_at") > F.col("ingested_at")).cast("long").alias("forecast_hours"),
    )
    return out


def name_collisions(locations: DataFrame, readings: DataFrame) -> DataFrame:
    shared = locations.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("location_count"),
        F.count_distinct("latitude", "longitude").alias("coordinate_pairs"),
    ).where(F.col("location_count") >= 2)
    rows = readings.groupBy("city_name").agg(F.count(F.lit(1)).alias("readings_rows"))
    out = shared.join(rows, "city_name", "left")
    return out.select(
        "city_name", F.col("location_count").cast("long"), F.col("coordinate_pairs").cast("long"),
        F.coalesce("readings_rows", F.lit(0)).cast("long").alias("readings_rows"),
    )


def forecast_revisions(accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """How far the first stored forecast of an hour was from the value that finally replaced it."""
    forecasts = accepted.where(
        (F.col("observed_at") > F.col("ingested_at")) & F.col("temperature_celsius").isNotNull())
    first = forecasts.groupBy(*KEY).agg(
        F.min(F.struct("ingested_at", "batch_id", "reading_id", "temperature_celsius")).alias("_f"))
    final = raw.where(F.col("temperature_celsius").isNotNull() & (F.col("observed_at") <= F.col("ingested_at")))
    err = first.join(final.select(*KEY, "temperature_celsius"), KEY).select(
        "city_name", F.abs(F.col("temperature_celsius") - F.col("_f.temperature_celsius")).alias("_e"))
    return err.groupBy("city_name").agg(
        F.count(F.lit(1)).cast("long").alias("key_count"),
        F.avg("_e").alias("mean_abs_error"),
        F.max("_e").alias("max_abs_error"),
    )


HOURS_PER_DAY = 24


def coverage_gaps(raw: DataFrame) -> DataFrame:
    """City-days of the raw table with fewer than 24 distinct hours, and how many are missing.

    A short day biases its rounded means toward the hours present, so the marts' daily values
    are only comparable across full days.
    """
    hours = raw.groupBy("city_name", F.to_date("observed_at").alias("observation_date")).agg(
        F.count_distinct(F.hour("observed_at")).alias("hours_present"))
    return hours.where(F.col("hours_present") < HOURS_PER_DAY).select(
        "city_name", "observation_date", F.col("hours_present").cast("long"),
        (F.lit(HOURS_PER_DAY) - F.col("hours_present")).cast("long").alias("hours_missing"),
    )
