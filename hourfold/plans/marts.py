"""Full refresh: staging, daily and both marts rebuilt from the raw table, and the data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourfold.operators import quality
from hourfold.operators.ranking import day_ranks as _day_ranks, extreme_days as _extreme_days
from hourfold.operators.rollup import city_stats as _city_stats, daily_rollup as _daily, observation_date
from hourfold.operators.rollup import tracking_span as _tracking_span
from hourfold.operators.staging import staging_rows
from hourfold.plans.inputs import Inputs
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import STAGING_COLUMNS, DAILY_COLUMNS


def save_staging(wh: Warehouse, staging: DataFrame, name: str = "staging") -> DataFrame:
    stored = wh.save(staging.withColumn("observation_date", observation_date()), name,
                     partition_by=["observation_date"], cluster_by=["city_name", "observed_at"])
    return stored.select(*STAGING_COLUMNS)


def save_daily(wh: Warehouse, daily: DataFrame, name: str = "daily") -> DataFrame:
    return wh.save(daily, name, partition_by=["observation_date"], cluster_by=["city_name"]).select(*DAILY_COLUMNS)


def publish_marts(wh: Warehouse, daily: DataFrame) -> dict[str, DataFrame]:
    """Rebuild city_stats and extreme_days in full from a stored daily table."""
    stats = wh.save(_city_stats(daily).orderBy("city_name"), "city_stats")
    extreme = wh.save(_extreme_days(daily).orderBy("city_name", "observation_date"), "extreme_days")
    return {"city_stats": stats, "extreme_days": extreme}


def run_full_refresh(wh: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    """Write staging, daily, city_stats and extreme_days, replacing earlier tables in full."""
    staging = save_staging(wh, staging_rows(raw))
    daily = save_daily(wh, _daily(staging))
    return {"staging": staging, "daily": daily, **publish_marts(wh, daily)}


def full_build(spark: SparkSession, root: str, label: str = "refresh") -> dict[str, DataFrame]:
    inp = Inputs(spark, root)
    return run_full_refresh(Warehouse(spark, label=label, parts=inp.parts), inp.raw())


def staging_table(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return save_staging(Warehouse(spark, label="staging_table", parts=inp.parts), staging_rows(inp.raw()))


def _daily_from_inputs(spark: SparkSession, root: str) -> DataFrame:
    return _daily(staging_rows(Inputs(spark, root).raw()))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="daily_rollup")
    return save_daily(wh, _daily_from_inputs(spark, root))


def city_stats(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="city_stats")
    daily = save_daily(wh, _daily_from_inputs(spark, root))
    return wh.save(_city_stats(daily).orderBy("city_name"), "city_stats")


def tracking_span(spark: SparkSession, root: str) -> DataFrame:
    return _tracking_span(_daily_from_inputs(spark, root))


def day_ranks(spark: SparkSession, root: str) -> DataFrame:
    return _day_ranks(_daily_from_inputs(spark, root))


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, label="extreme_days")
    daily = save_daily(wh, _daily_from_inputs(spark, root))
    return publish_marts(wh, daily)["extreme_days"]


def refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the raw table; returns the city statistics."""
    return full_build(spark, root, "refresh_job")["city_stats"]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(full_build(spark, root, "checks"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(full_build(spark, root, "checks"))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(full_build(spark, root, "checks"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 36 checks over a full build, written as a report table."""
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="quality_report", parts=inp.parts)
    tables = run_full_refresh(wh, inp.raw())
    return wh.save(quality.quality_report(tables), "quality_report")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses to the marts in one job; returns the extreme days."""
    from hourfold.plans.ingest import run_ingest

    wh = Warehouse(spark, label="end_to_end")
    raw = run_ingest(spark, root, wh)
    return run_full_refresh(wh, raw)["extreme_days"]
