"""Queries over the location list, landed API responses and their attempt logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.operators import audit
from hourfold.operators.observations import isolate_failures as _isolate, observation_records as _records
from hourfold.operators.upsert import fetch_rows, merge_rows
from hourfold.operators.pressure import rate_limit_pressure as _pressure
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import RAW_COLUMNS
from hourfold.sources import locations as loc, requests
from hourfold.sources.payloads import parse_payload as _parse, truncated_payloads as _truncated, unzip_hourly as _unzip
from hourfold.sources.tables import Tables


def tracked_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every location with its problem; unusable entries also go to a quarantine table."""
    tracked = loc.tracked_locations(Tables(spark, root).locations)
    wh = Warehouse(spark, label="tracked_locations")
    stored = wh.save(tracked, "locations")
    wh.save(stored.where(F.col("problem").isNotNull()), "quarantine_locations")
    return stored


def request_plan(spark: SparkSession, root: str, default_past_days: int = loc.DEFAULT_PAST_DAYS) -> DataFrame:
    return loc.request_plan(Tables(spark, root).locations, default_past_days)


def parsed_fetches(spark: SparkSession, root: str) -> DataFrame:
    return _parse(Tables(spark, root).fetches)


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    return parsed_fetches(spark, root).select(
        "fetch_id", "status", "times", "temperature_2m", "apparent_temperature", "relative_humidity_2m",
        "precipitation", "wind_speed_10m")


def unzip_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _unzip(parsed_fetches(spark, root))


def observation_records(spark: SparkSession, root: str) -> DataFrame:
    return _records(parsed_fetches(spark, root)).drop("hour_index")


def isolate_failures(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="isolate_failures")
    return wh.save(_isolate(parsed_fetches(spark, root)), "quarantine_fetches")


def truncated_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _truncated(parsed_fetches(spark, root))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return audit.fetch_facts(parsed_fetches(spark, root), Tables(spark, root).fetch_attempts)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="ingest_metrics")
    return wh.save(audit.ingest_metrics(_facts(spark, root)), "ingest_metrics")


def ingest_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingest_metrics_by_run(_facts(spark, root))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.fetch_outcomes(t.fetches, t.fetch_attempts)


def backoff_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.backoff_audit(Tables(spark, root).fetch_attempts)


def rate_limit_pressure(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _pressure(t.fetches, t.fetch_attempts)


def raw_from_fetches(parsed: DataFrame) -> DataFrame:
    """Observation records of every good fetch upserted into an empty raw table."""
    records = _records(parsed, carry=["requested_at"])
    return merge_rows(fetch_rows(records)).select(*RAW_COLUMNS)


def run_ingest(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """The ingest job: parse with the declared schema, quarantine failed fetches, upsert the rest
    into the raw table and write the ingest metrics. Returns the stored raw table."""
    from hourfold.plans.load import save_raw

    t = Tables(spark, root)
    with wh.transaction():
        parsed = wh.save(_parse(t.fetches), "parsed_fetches")
        wh.save(_isolate(parsed), "quarantine_fetches")
        wh.save(audit.ingest_metrics(audit.fetch_facts(parsed, t.fetch_attempts)), "ingest_metrics")
        return save_raw(wh, raw_from_fetches(parsed))


def ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest(spark, root, Warehouse(spark, label="ingest_job"))


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every planned request with the attempts it took and the body that arrived, from the recorded responses."""
    t = Tables(spark, root)
    wh = Warehouse(spark, label="fetch_payloads")
    landed = wh.save(requests.landed_responses(loc.request_plan(t.locations), t.fetches, t.fetch_attempts), "responses")
    wh.save(requests.attempt_log(landed), "attempt_log")
    return landed.drop("calls")


def run_fetch_and_load(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """From the location list to the raw table: plan, request with retries, land, load.

    Writes ``responses`` and ``attempt_log``, the failed requests with their reasons, the raw table, and
    per run the requests, those that loaded nothing and the rows loaded. All tables are switched together, so a rerun after a stop starts
    from the same state and gives the same raw table.
    """
    from hourfold.plans.load import save_raw

    t = Tables(spark, root)
    with wh.transaction():
        landed = wh.save(requests.landed_responses(loc.request_plan(t.locations), t.fetches, t.fetch_attempts), "responses")
        wh.save(requests.attempt_log(landed), "attempt_log")
        parsed = wh.save(_parse(landed.drop("calls", "attempts", "rate_limited")), "parsed_responses")
        failed = wh.save(_isolate(parsed), "quarantine_requests")
        records = wh.save(_records(parsed, carry=["run_id", "requested_at"]), "observations")
        per_run = landed.groupBy("run_id").agg(F.count("*").alias("requests"))
        lost = landed.join(failed, "fetch_id", "left_semi").groupBy("run_id").agg(F.count("*").alias("failed_requests"))
        loaded = records.groupBy("run_id").agg(F.count("*").alias("rows_loaded"))
        wh.save(per_run.join(lost, "run_id", "left").join(loaded, "run_id", "left").fillna(0), "run_counts")
        return save_raw(wh, merge_rows(fetch_rows(records)).select(*RAW_COLUMNS))


def fetch_and_load(spark: SparkSession, root: str) -> DataFrame:
    return run_fetch_and_load(spark, root, Warehouse(spark, label="fetch_and_load"))
