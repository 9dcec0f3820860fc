"""Physical plan shapes: shared window exchange, no Python in the core jobs, pushdown."""

import datetime as dt
import os

from hourfold.operators.ranking import extreme_days
from hourfold.operators.rollup import daily_rollup
from hourfold.operators.staging import staging_rows
from hourfold.plans.inputs import Inputs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_five_rankings_share_one_exchange(spark):
    inp = Inputs(spark, os.path.join(data_dir(), "sf0.001"))
    ranked = extreme_days(daily_rollup(staging_rows(inp.raw())))
    plan = _plan(ranked)
    above_rollup = plan.split("HashAggregate")[0]
    assert above_rollup.count("Exchange") == 1 and "hashpartitioning(city_name" in above_rollup


def test_core_jobs_run_in_the_jvm(spark):
    inp = Inputs(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(extreme_days(daily_rollup(staging_rows(inp.raw()))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_load_time_filter_reaches_the_scan(spark):
    inp = Inputs(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(inp.raw_until(dt.datetime(2024, 2, 1)))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from hourfold.operators.audit import coverage_gaps
    from tests.compare import rows_of_spark

    inp = Inputs(spark, os.path.join(data_dir(), "odd"))
    raw = inp.raw()
    utc = sorted(map(repr, rows_of_spark(coverage_gaps(raw)))), sorted(map(repr, rows_of_spark(raw)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        zoned = sorted(map(repr, rows_of_spark(coverage_gaps(raw)))), sorted(map(repr, rows_of_spark(raw)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == zoned
