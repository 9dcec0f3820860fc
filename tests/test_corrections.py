"""Corrections change the stored tables exactly where a rebuild without the corrected rows differs."""

import os
from collections import Counter

import pytest
from hourfold.operators import corrections as ops, replay as rp
from hourfold.operators.rollup import daily_rollup
from hourfold.operators.staging import staging_rows
from hourfold.operators.upsert import stored_rows
from hourfold.plans import corrections
from hourfold.plans.inputs import Inputs
from hourfold.plans.sql import DAILY_ROLLUP_SQL, RAW_TABLE_SQL
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import DAILY_COLUMNS, RAW_COLUMNS
from tests.compare import _norm, diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.fixture
def warehouses(monkeypatch):
    """The warehouses that the jobs under test open."""
    opened = []

    def opening(*args, **kwargs):
        opened.append(Warehouse(*args, **kwargs))
        return opened[-1]
    monkeypatch.setattr(corrections, "Warehouse", opening)
    return opened


def _without(root, low, high):
    """DuckDB over the landed tables without the batches loaded after ``low`` and until ``high``."""
    con = duck(root)
    lower = f"ingested_at <= TIMESTAMP '{low}' OR" if low else ""
    con.sql(f"CREATE OR REPLACE VIEW readings AS SELECT * FROM read_parquet('{root}/readings.parquet') WHERE {lower} ingested_at > TIMESTAMP '{high}'")
    return con


@pytest.mark.parametrize("dataset,chosen", [("sf0.001", None), ("odd", None), ("odd", (0, 40))])
def test_undone_runs(spark, warehouses, dataset, chosen):
    root = os.path.join(data_dir(), dataset)
    inp = Inputs(spark, root)
    runs = rp.collect_runs(inp.tables.load_runs)
    if chosen is None:
        loads = [r[0] for r in inp.accepted.select("ingested_at").distinct().collect()]
        busy = [i for i, run in enumerate(runs) if any((i == 0 or t > runs[i - 1].finished_at) and t <= run.finished_at for t in loads)][-7:]
        first, last, ids = busy[0], busy[-1], ()
    else:
        (first, last), ids = chosen, (runs[chosen[0]].run_id, runs[chosen[1]].run_id)
    found = {tuple(_norm(x) for x in r) for r in corrections.undo_runs(spark, root, *ids).collect()}

    con = _without(root, runs[first - 1].finished_at if first else None, runs[last].finished_at)
    columns, after = rows_of_duck(con, DAILY_ROLLUP_SQL)
    _, before = rows_of_duck(duck(root), DAILY_ROLLUP_SQL)
    before, after = ({r[:2]: r for r in rows} for rows in (before, after))
    n, t = columns.index("hourly_readings"), columns.index("avg_temp_celsius")
    expected = set()
    for day in before.keys() | after.keys():
        b, a = before.get(day), after.get(day)
        if a != b:
            change = "removed" if a is None else "restored" if b is None else "changed"
            expected.add((*day, change, b and b[n], a and a[n], b and b[t], a and a[t]))
    assert found == expected and found

    (wh,) = warehouses
    old_ids = {r[1:]: r[0] for r in rows_of_spark(inp.raw().select("id", "city_name", "observed_at"))}
    raw = wh.read("raw", RAW_COLUMNS)
    assert all(old_ids[r[1:]] == r[0] for r in rows_of_spark(raw.select("id", "city_name", "observed_at")))
    values = ", ".join(RAW_COLUMNS[1:])
    assert diff(raw.drop("id"), con, f"SELECT {values} FROM ({RAW_TABLE_SQL})") is None
    assert diff(wh.read("daily", DAILY_COLUMNS), con, DAILY_ROLLUP_SQL) is None


def test_mended_tables_pass_their_range_checks(spark, warehouses):
    root = os.path.join(data_dir(), "odd")
    assert corrections.mend_out_of_range(spark, root).count() > 0
    (wh,) = warehouses
    failing = wh.read("quality_report").where("table_name = 'staging' and check_name = 'accepted_range' and not passed")
    assert failing.count() == 0
    raw = wh.read("raw", RAW_COLUMNS)
    assert ops.out_of_range_values(stored_rows(raw)).count() == 0
    assert Counter(rows_of_spark(wh.read("daily", DAILY_COLUMNS))) == Counter(rows_of_spark(daily_rollup(staging_rows(raw))))
