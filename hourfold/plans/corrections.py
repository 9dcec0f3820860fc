"""Jobs that correct a stored raw table and everything built from it, only where it changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.functions import ntz_literal
from hourfold.operators import corrections, quality
from hourfold.operators.replay import collect_runs, load_times_by_run
from hourfold.operators.upsert import batch_rows, merge_rows, stored_rows
from hourfold.plans.inputs import Inputs
from hourfold.plans.load import save_raw
from hourfold.plans.marts import publish_marts, run_full_refresh
from hourfold.plans.touched_days import replace_raw_rows, rows_of_keys
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import DAILY_COLUMNS, KEY, RAW_COLUMNS, STAGING_COLUMNS

LATEST_RUNS = 7


def _loaded_by(runs: list, first: int, last: int) -> Column:
    """Whether a row was loaded by one of the runs from position ``first`` to ``last``."""
    inside = F.col("ingested_at") <= ntz_literal(runs[last].finished_at)
    return inside & (F.col("ingested_at") > ntz_literal(runs[first - 1].finished_at)) if first else inside


def undo_runs(spark: SparkSession, root: str, first_run: int | None = None, last_run: int | None = None) -> DataFrame:
    """Take the batches of the runs from ``first_run`` to ``last_run`` (run ids) back out of all tables.

    By default, these are the first and last of the latest seven runs that loaded anything. Earlier values
    return, hours that only these batches brought vanish, and remaining keys keep their id. The batches stay
    in ``undone_readings``. Returns the city-days that changed.
    """
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="undo_runs", parts=inp.parts)
    before = run_full_refresh(wh, save_raw(wh, inp.raw()))["daily"]
    runs = collect_runs(inp.tables.load_runs)
    place = {run.run_id: i for i, run in enumerate(runs)}
    if first_run is None or last_run is None:
        busy = sorted(r.run - 1 for r in load_times_by_run(spark, inp.accepted, runs).select("run").distinct().collect())[-LATEST_RUNS:]
        first, last = (busy[0], busy[-1]) if busy else (0, -1)
    first = first if first_run is None else place[first_run]
    last = last if last_run is None else place[last_run]
    undone = _loaded_by(runs, first, last) if first <= last else F.lit(False)

    with wh.transaction():
        taken = wh.save(inp.accepted.where(undone), "undone_readings")
        keys = wh.save(taken.select(*KEY).distinct(), "undone_keys")
        rows = stored_rows(inp.legacy_raw).unionByName(batch_rows(inp.accepted.where(~undone), inp.id_offset))
        restored = merge_rows(rows_of_keys(rows, keys), inp.parts).drop("id")
        ids = wh.read("raw", ["id", *KEY])
        after = replace_raw_rows(wh, keys, restored.join(ids, KEY).select(*RAW_COLUMNS))
        publish_marts(wh, after)
    return corrections.day_changes(before, after)


def mend_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Replace values outside their declared range by the last valid one an earlier load delivered.

    The bad values stay in ``mended_values``, which is returned. The tables built from the raw table follow,
    and the data checks are evaluated anew.
    """
    inp = Inputs(spark, root)
    wh = Warehouse(spark, label="mend_out_of_range", parts=inp.parts)
    raw = save_raw(wh, inp.raw())
    run_full_refresh(wh, raw)
    rows = stored_rows(inp.legacy_raw).unionByName(batch_rows(inp.accepted, inp.id_offset))
    with wh.transaction():
        suspects = wh.save(raw.where(corrections.has_bad_value()).select(*KEY), "suspect_keys")
        found = wh.save(corrections.out_of_range_values(rows_of_keys(rows, suspects)), "mended_values")
        keys = wh.save(found.select(*KEY).distinct(), "mended_keys")
        daily = replace_raw_rows(wh, keys, corrections.mended_rows(raw, found))
        tables = {"staging": wh.read("staging", STAGING_COLUMNS), "daily": daily.select(*DAILY_COLUMNS), **publish_marts(wh, daily)}
        wh.save(quality.quality_report(tables), "quality_report")
    return found
