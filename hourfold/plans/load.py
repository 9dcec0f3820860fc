"""Queries over submitted reading batches and the raw table they are upserted into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.operators import audit, reports, spells, stray_loads
from hourfold.operators.maintenance import latest, lookback_start, past_mark, replace_by_key
from hourfold.operators.schema_evolution import add_missing_columns as with_columns
from hourfold.operators.replay import key_versions
from hourfold.operators.staging import staging_rows
from hourfold.operators.upsert import SOURCE_BATCH, batch_rows, dealt_rows, load_counts as _load_counts, merge_dealt, merge_rows, stored_rows
from hourfold.plans.inputs import Inputs
from hourfold.plans.marts import publish_marts
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import KEY, RAW_COLUMNS, RAW_SCHEMA, STAGING_COLUMNS, LEGACY_COLUMNS
from hourfold.operators.observations import observation_records
from hourfold.operators.rollup import daily_rollup, observation_date
from hourfold.sources.payloads import parse_payload

REPLAY_SHIFT_DAYS = 400


def save_raw(wh: Warehouse, raw: DataFrame, name: str = "raw") -> DataFrame:
    """Store the raw table partitioned by observation date."""
    stored = wh.save(raw.withColumn("observation_date", observation_date()), name,
                     partition_by=["observation_date"], cluster_by=KEY)
    return stored.select(*RAW_COLUMNS)


def conform_raw(spark: SparkSession, root: str) -> DataFrame:
    """Batches refused by the raw table's constraints, written to a quarantine table."""
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="conform_raw")
    rejected = wh.save(inp.rejected, "quarantine_batches")
    return rejected


def add_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the stored legacy raw table to the current schema in place.

    No file is rewritten for an additive change: the stored table takes on the current schema, and
    old files show NULL in the added columns. Doing it twice changes nothing.
    """
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="add_missing_columns")
    wh.save(inp.tables.legacy_readings, "raw")
    return wh.follow_schema("raw", RAW_SCHEMA)


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows and every accepted batch upserted by (city_name, observed_at)."""
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="raw_table", parts=inp.parts)
    return save_raw(wh, inp.raw())


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).raw().select(*KEY, "id")


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return _load_counts(inp.legacy_raw, inp.readings, inp.rejected)


def batch_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.batch_key_conflicts(Inputs(spark, root).readings)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_deliveries(Inputs(spark, root).readings)


def replay_batches_twice(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch, then every batch again 400 days later: only load times may move."""
    inp = Inputs(spark, root)
    rows = dealt_rows(stored_rows(inp.legacy_raw).unionByName(batch_rows(inp.accepted, inp.id_offset)), inp.parts)
    # Each batch row is loaded a second time where it was dealt to, so that it moves only once.
    loads = F.when(F.col("_src") == SOURCE_BATCH, F.array(F.lit(0), F.lit(REPLAY_SHIFT_DAYS))).otherwise(F.array(F.lit(0)))
    both = rows.withColumn("_shift", F.explode(loads)).withColumn("_t", F.col("_t") + F.make_dt_interval("_shift"))
    return merge_dealt(both).select(*RAW_COLUMNS)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audit.coverage_gaps(Inputs(spark, root).raw())


def freshness_by_city(spark: SparkSession, root: str) -> DataFrame:
    return audit.freshness_by_city(Inputs(spark, root).raw())


def name_collisions(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return audit.name_collisions(inp.tables.locations, inp.readings)


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return audit.forecast_revisions(inp.accepted, inp.raw())


ADDED_MEASURES = ["apparent_temperature", "relative_humidity_pct"]
ADDED_DAILY = ["avg_apparent_temp_celsius", "max_apparent_temp_celsius", "min_apparent_temp_celsius", "avg_relative_humidity_pct"]


def _stage_old_columns(inp: Inputs, wh: Warehouse) -> DataFrame:
    """Stage the legacy table alone, as before feels-like and humidity were measured."""
    staged = staging_rows(merge_rows(stored_rows(inp.legacy_raw), inp.parts).select(*RAW_COLUMNS)).drop(*ADDED_MEASURES)
    return wh.save(staged.withColumn("observation_date", observation_date()), "staging", ["observation_date"], KEY)


def _stage_current_columns(inp: Inputs, wh: Warehouse) -> DataFrame:
    """Give the stored table the current columns, NULL in old rows, then stage what was loaded since its mark.

    Only dates with newly loaded rows are rewritten.
    """
    old = wh.read("staging")
    batch = staging_rows(past_mark(inp.raw(), "ingested_at", latest(old, "ingested_at"))).withColumn("observation_date", observation_date())
    wh.follow_schema("staging", batch.schema)
    batch = wh.save(batch, "staging_batch", ["observation_date"])
    dates = [r[0] for r in batch.select("observation_date").distinct().collect()]
    target = wh.read("staging", partitions=dates)
    return wh.replace_partitions(replace_by_key(target, batch, ["observation_id"]), "staging", ["observation_date"], cluster_by=KEY)


def sync_columns(spark: SparkSession, root: str) -> DataFrame:
    """Staging built under the old raw schema, carried into the current one by an incremental run.

    Old rows keep NULL in the two added columns; rows loaded since replace those with the same id.
    """
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="sync_columns", parts=inp.parts)
    _stage_old_columns(inp, wh)
    return _stage_current_columns(inp, wh).select(*STAGING_COLUMNS)


def schema_change_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily table carried through a schema change by two scheduled refreshes.

    The first works without feels-like and humidity. The second adds their columns to the stored tables and
    recomputes the days from the latest one's eve on; earlier days keep their values, with NULL in the
    added columns. Both marts are rebuilt from the result.
    """
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="schema_change_refresh", parts=inp.parts)
    with wh.transaction():
        old = with_columns(_stage_old_columns(inp, wh), T.StructType([f for f in RAW_SCHEMA.fields if f.name != "id"]))
        wh.save(daily_rollup(old).drop(*ADDED_DAILY), "daily", ["observation_date"], ["city_name"])
    with wh.transaction():
        staging = _stage_current_columns(inp, wh)
        start = lookback_start(latest(wh.read("daily"), "observation_date"))
        recent = staging if start is None else staging.where(F.col("observation_date") >= F.lit(start))
        daily = wh.replace_partitions(daily_rollup(recent), "daily", ["observation_date"], cluster_by=["city_name"])
        publish_marts(wh, daily)
    return daily


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    daily = Warehouse(spark, label="missing_days").save(daily_rollup(staging_rows(Inputs(spark, root).raw())), "daily")
    return spells.missing_days(daily)


def weather_spells(spark: SparkSession, root: str) -> DataFrame:
    return spells.weather_spells(daily_rollup(staging_rows(Inputs(spark, root).raw())))


def retired_location_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root).tables
    return stray_loads.retired_location_loads(t.locations, t.fetches, t.readings)


def unloaded_fetches(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    records = observation_records(parse_payload(inp.tables.fetches), carry=["run_id", "requested_at"])
    return stray_loads.unloaded_fetches(records, inp.raw())


def raw_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed of all changes to the raw table; readers continue after the last batch they have seen."""
    inp = Inputs(spark, root)
    versions = key_versions(inp.legacy_raw, inp.accepted, inp.id_offset, inp.parts)
    return Warehouse(spark, label="raw_changes").save(reports.raw_changes(versions), "raw_changes")


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_report(daily_rollup(staging_rows(Inputs(spark, root).raw())))
