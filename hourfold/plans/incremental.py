"""Queries over the scheduled incremental refresh, replayed across every load run.

The replay itself is ``hourfold.operators.replay``; these functions bind it to the landed tables,
write the tables the schedule maintains and derive the audit views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.functions import ntz_literal
from hourfold.operators import history, quality, replay as rp, stray_loads
from hourfold.operators.ranking import extreme_days
from hourfold.operators.rollup import city_stats, daily_rollup
from hourfold.operators.staging import staging_rows
from hourfold.operators.upsert import batch_rows, merge_rows, stored_rows
from hourfold.plans.inputs import Inputs
from hourfold.plans.marts import save_daily, save_staging
from hourfold.plans.touched_days import rows_of_keys
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import DAILY_COLUMNS, DAILY_MEASURES, KEY, DAY_KEY, RAW_COLUMNS


def run_replay(spark: SparkSession, root: str) -> tuple[Inputs, rp.Replay]:
    inp = Inputs(spark, root)
    rep = rp.replay(spark, inp.legacy_raw, inp.accepted, inp.tables.load_runs, inp.id_offset, parts=inp.parts)
    return inp, rep


def staging_incremental(spark: SparkSession, root: str) -> DataFrame:
    inp, rep = run_replay(spark, root)
    return save_staging(Warehouse(spark, label="staging_incremental", parts=inp.parts), rep.staging)


def daily_incremental(spark: SparkSession, root: str) -> DataFrame:
    inp, rep = run_replay(spark, root)
    return save_daily(Warehouse(spark, label="daily_incremental", parts=inp.parts), rep.daily)


def lost_revisions(spark: SparkSession, root: str) -> DataFrame:
    _, rep = run_replay(spark, root)
    inc = rep.daily.alias("i")
    full = daily_rollup(rep.staging).alias("f")
    j = inc.join(full, [F.col(f"i.{k}") == F.col(f"f.{k}") for k in DAY_KEY], "full_outer")
    in_i = F.col("i.city_name").isNotNull()
    in_f = F.col("f.city_name").isNotNull()
    same = F.struct(*[F.col(f"i.{c}") for c in DAILY_MEASURES]).eqNullSafe(
        F.struct(*[F.col(f"f.{c}") for c in DAILY_MEASURES]))
    return j.where(~(in_i & in_f) | ~same).select(
        F.coalesce("i.city_name", "f.city_name").alias("city_name"),
        F.coalesce("i.observation_date", "f.observation_date").alias("observation_date"),
        in_i.alias("in_incremental"),
        in_f.alias("in_rebuild"),
        F.col("i.hourly_readings").alias("hourly_readings_incremental"),
        F.col("f.hourly_readings").alias("hourly_readings_rebuild"),
        F.col("i.avg_temp_celsius").alias("avg_temp_incremental"),
        F.col("f.avg_temp_celsius").alias("avg_temp_rebuild"),
    )


def stale_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    _, rep = run_replay(spark, root)
    current = staging_rows(rep.raw).alias("c")
    staged = rep.staging.alias("s")
    j = staged.join(current, [F.col(f"s.{k}") == F.col(f"c.{k}") for k in KEY], "left")
    cols = ["temperature_celsius", "apparent_temperature", "relative_humidity_pct", "precipitation_mm",
            "wind_speed_kmh", "ingested_at"]
    same = F.struct(*[F.col(f"s.{c}") for c in cols]).eqNullSafe(F.struct(*[F.col(f"c.{c}") for c in cols]))
    absent = F.col("c.city_name").isNull()
    reason = F.when(absent, F.lit("raw_temperature_null")).when(~same, F.lit("values_differ"))
    return j.select(
        F.col("s.city_name").alias("city_name"), F.col("s.observed_at").alias("observed_at"),
        reason.alias("reason"),
        F.col("s.temperature_celsius").alias("staged_temperature"),
        F.col("c.temperature_celsius").alias("current_temperature"),
    ).where(F.col("reason").isNotNull())


def pending_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    inp, rep = run_replay(spark, root)
    mark = rep.staging.agg(F.max("ingested_at")).first()[0]
    if mark is None:
        return inp.raw().where(F.col("temperature_celsius").isNotNull())
    # Only keys with a row loaded past the mark can be pending, so only their rows are merged.
    past = F.col("ingested_at") > ntz_literal(mark)
    rows = stored_rows(inp.legacy_raw).unionByName(batch_rows(inp.accepted, inp.id_offset))
    keys = Warehouse(spark, label="pending_staging_rows").save(rows.where(past).select(*KEY).distinct(), "pending_keys")
    raw = merge_rows(rows_of_keys(rows, keys)).select(*RAW_COLUMNS)
    return raw.where(past & F.col("temperature_celsius").isNotNull())


def refresh_run_log(spark: SparkSession, root: str) -> DataFrame:
    _, rep = run_replay(spark, root)
    return Warehouse(spark, label="refresh_run_log").save(rp.refresh_run_log(rep), "refresh_run_log")


def extreme_days_incremental(spark: SparkSession, root: str) -> DataFrame:
    _, rep = run_replay(spark, root)
    return extreme_days(rep.daily)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Staging and daily kept incrementally over all runs, both marts rebuilt from that daily."""
    inp, rep = run_replay(spark, root)
    wh = Warehouse(spark, label="incremental_refresh", parts=inp.parts)
    save_staging(wh, rep.staging)
    daily = save_daily(wh, rep.daily)
    wh.save(extreme_days(daily).orderBy("city_name", "observation_date"), "extreme_days")
    return wh.save(city_stats(daily).orderBy("city_name"), "city_stats")


def city_stats_by_run(spark: SparkSession, root: str) -> DataFrame:
    _, rep = run_replay(spark, root)
    return rp.city_stats_by_run(rep)


def _stats_by_run(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    _, rep = run_replay(spark, root)
    return wh.save(rp.city_stats_by_run(rep), "city_stats_by_run")


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="snapshot_history")
    return wh.save(history.snapshot_history(_stats_by_run(spark, root, wh)), "city_stats_history")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="snapshot_changes")
    return history.snapshot_changes(_stats_by_run(spark, root, wh))


def as_of_lookup(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="as_of_lookup")
    hist = wh.save(history.snapshot_history(_stats_by_run(spark, root, wh)), "city_stats_history")
    return history.as_of_lookup(inp.tables.asof_requests, hist)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily schedule at every run (load, refresh, snapshot, test); the last run's checks."""
    inp, rep = run_replay(spark, root)
    wh = Warehouse(spark, label="daily_run", parts=inp.parts)
    staging = save_staging(wh, rep.staging)
    daily = save_daily(wh, rep.daily)
    tables = {
        "staging": staging,
        "daily": daily,
        "city_stats": wh.save(city_stats(daily).orderBy("city_name"), "city_stats"),
        "extreme_days": wh.save(extreme_days(daily).orderBy("city_name", "observation_date"), "extreme_days"),
    }
    wh.save(history.snapshot_history(rp.city_stats_by_run(rep)), "city_stats_history")
    return wh.save(quality.quality_report(tables), "quality_report")


def snapshot_churn(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_churn(snapshot_history(spark, root))


def late_batch_effect(spark: SparkSession, root: str) -> DataFrame:
    inp, rep = run_replay(spark, root)
    return stray_loads.late_batch_effect(inp.accepted, rep.run_info)


def conditions_as_of(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    requests = inp.tables.asof_requests
    # Stored, so that their number is known: a few keys are sent to the readings, which then stay in place.
    keys = Warehouse(spark, label="conditions_as_of").save(history.asked_hours(requests), "asked_hours")
    legacy, accepted = (rows.join(keys, KEY, "left_semi") for rows in (inp.legacy_raw, inp.accepted))
    return history.conditions_as_of(requests, rp.key_versions(legacy, accepted, inp.id_offset))
