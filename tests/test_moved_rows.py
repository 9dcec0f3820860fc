"""Readings are by far the largest table: jobs move them between tasks once, and only where they must."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hourfold.operators import audit, replay, reports, upsert
from hourfold.plans import incremental, load
from hourfold.plans.inputs import Inputs
from hourfold.schemas import INPUT_SCHEMAS

START = "timestamp_ntz '2024-03-01 00:00:00'"


def _typed(frame, name):
    return frame.select(*[F.col(f.name).cast(f.dataType) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in INPUT_SCHEMAS[name].fields])


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Ten daily loads of four cities, each of 200 hours; made up for these tests. One batch has no latitude."""
    root = str(tmp_path_factory.mktemp("landed"))
    n = F.col("id")
    batch = F.floor(n / 200)
    rows = spark.range(8000).select(
        n.alias("reading_id"), batch.alias("batch_id"), F.concat(F.lit("City "), batch % 4).alias("city_name"),
        F.when(batch != 7, 1.5).alias("latitude"), F.lit(2.5).alias("longitude"),
        F.expr(f"{START} + make_dt_interval(cast(floor(floor(id / 200) / 4) as int), cast(id % 200 as int))").alias("observed_at"),
        *[F.rand(i).alias(m) for i, m in enumerate(replay.MEASURES)],
        F.expr(f"{START} + make_dt_interval(cast(floor(floor(id / 200) / 4) as int), 6)").alias("ingested_at"))
    _typed(rows, "readings").write.parquet(f"{root}/readings.parquet")
    _typed(rows.limit(0).withColumn("id", F.lit(0)), "legacy_readings").write.parquet(f"{root}/legacy_readings.parquet")
    runs = spark.range(10).select(n.alias("run_id"), F.expr(f"{START} + make_dt_interval(cast(id as int), 7)").alias("finished_at"), (n == 0).alias("full_refresh"))
    _typed(runs, "load_runs").write.parquet(f"{root}/load_runs.parquet")
    asked = spark.range(5).select(n.alias("request_id"), F.lit("City 1").alias("city_name"), F.expr(f"{START} + make_dt_interval(cast(id as int), 8)").alias("as_of"))
    _typed(asked, "asof_requests").write.parquet(f"{root}/asof_requests.parquet")
    return root


@pytest.fixture
def large_tables(spark):
    """Have the readings count as a large table, as they do outside of tests."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20000")
    yield
    spark.conf.set(name, before)


def _moves(frame) -> list[str]:
    """The shuffles of a plan, as it is before the first task runs."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "Exchange hashpartitioning" in line]


def test_refused_batches_are_taken_out_in_place(spark, landed, large_tables):
    accepted = Inputs(spark, landed).accepted
    assert not _moves(accepted)
    assert accepted.count() == 7800
    assert len(_moves(load.replay_batches_twice(spark, landed))) == 1


def test_versions_and_changes_move_rows_once(spark, landed, large_tables):
    inp = Inputs(spark, landed)
    changes = reports.raw_changes(replay.key_versions(inp.legacy_raw, inp.accepted, inp.id_offset))
    assert len(_moves(changes)) == 1
    assert changes.where("change = 'insert'").count() == inp.raw().count()


def test_takes_stay_in_place_until_they_are_days(spark, landed, large_tables):
    _, rep = incremental.run_replay(spark, landed)
    assert "SortMergeJoin" not in rep.feeding._jdf.queryExecution().executedPlan().toString()


def test_batches_are_searched_for_conflicts_in_one_place(spark, landed):
    assert len(_moves(audit.batch_key_conflicts(Inputs(spark, landed).readings))) == 1


def test_conditions_look_only_at_requested_hours(spark, landed, large_tables):
    conditions = incremental.conditions_as_of(spark, landed)
    assert "LeftSemi, BuildRight" in conditions._jdf.queryExecution().executedPlan().toString()
    assert conditions.where("ingested_at is not null").count() == 5


def test_rows_are_dealt_before_they_are_merged(spark, landed, large_tables):
    plan = Inputs(spark, landed).raw()._jdf.queryExecution().executedPlan().toString().splitlines()
    exchange = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert not [line for line in plan[exchange:] if "SortAggregate" in line]


def test_many_readings_are_dealt_into_more_parts(spark, landed, monkeypatch):
    usual = Inputs(spark, landed).raw().collect()
    monkeypatch.setattr(upsert, "TASK_ROWS", 700)
    inp, rep = incremental.run_replay(spark, landed)
    assert inp.parts == 12
    assert ", 12)" in _moves(inp.raw())[0]
    assert len(rep.takes.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(inp.raw().collect()) == sorted(usual)
    staged = incremental.staging_incremental(spark, landed)
    assert staged.count() == rep.staging.count() > 0 and staged.exceptAll(rep.staging).isEmpty()


def test_a_legacy_row_loaded_late_holds_batches_back(spark, landed):
    inp = Inputs(spark, landed)
    late = inp.accepted.limit(1).select(
        F.lit(1).cast("long").alias("id"), F.lit("City 9").alias("city_name"), "latitude", "longitude", "observed_at", *replay.MEASURES,
        F.expr(f"{START} + interval 1 day 6 hours 30 minutes").alias("ingested_at"))
    rep = replay.replay(spark, late, inp.accepted, inp.tables.load_runs, inp.id_offset)
    # Batches 4 to 7 were loaded by the second run, half an hour before the legacy row.
    assert {r.run for r in rep.takes.select("run").distinct().collect()} == {1, *range(3, 11)}
    assert rep.runs[1].mark == rep.runs[2].mark == late.first().ingested_at


def test_late_batches_are_found_in_place(spark, landed, large_tables):
    effect = incremental.late_batch_effect(spark, landed)
    assert "(ingested_at" not in " ".join(_moves(effect))


def test_pending_rows_are_merged_for_their_keys_only(spark, landed, large_tables):
    pending = incremental.pending_staging_rows(spark, landed)
    assert not _moves(pending)  # every batch was staged by the last run, so no key is left to merge
    assert pending.isEmpty()


def test_the_replay_tells_the_raw_table_without_merging_it_again(spark, landed, large_tables):
    inp, rep = incremental.run_replay(spark, landed)
    assert not _moves(rep.raw)
    merged = inp.raw_until(rep.runs[-1].finished_at)
    assert rep.raw.count() == merged.count() and rep.raw.exceptAll(merged).isEmpty()


def test_stale_rows_are_found_without_reading_the_batches_again(spark, landed):
    stale = incremental.stale_staged_rows(spark, landed)
    assert not [name for name in stale.inputFiles() if "readings.parquet" in name]


def test_one_replay_tells_staging_after_any_run(spark, landed):
    inp, rep = incremental.run_replay(spark, landed)
    earlier = replay.replay(spark, inp.legacy_raw, inp.accepted, inp.tables.load_runs.where("run_id < 6"), inp.id_offset)
    staged = rep.staging_after(6)
    assert staged.count() == earlier.staging.count() > 0 and staged.exceptAll(earlier.staging).isEmpty()
    assert rep.staging_after(0).isEmpty()
