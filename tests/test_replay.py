"""The set-based replay of the incremental refresh equals a run-by-run replay.

The run-by-run side (tests/bruteforce.py) rebuilds raw at each load run and applies the staging and
daily rules with DELETE and INSERT in DuckDB; the views derived from it are plain SQL or Python.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from hourfold.plans import incremental
from hourfold.plans.sql import CITY_STATS_CTE, RANKED_CTE, RAW_CTES, _not_null_rows, _range_rows, UNIQUE_ROWS
from tests import bruteforce
from tests.compare import _norm, rows_of_spark
from tests.conftest import data_dir

DATASETS = ["sf0.001", "odd"]


def _norm_rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _same(got, want):
    a, b = Counter(got), Counter(want)
    assert a == b, f"spark only {list((a - b).elements())[:3]}; run-by-run only {list((b - a).elements())[:3]}"


@pytest.fixture(scope="module", params=DATASETS)
def replayed(request):
    root = os.path.join(data_dir(), request.param)
    con, log, stats = bruteforce.replay(root)
    return root, con, log, stats


def _history(stats):
    """Type 2 history from per-run statistics, one snapshot at a time."""
    open_versions, versions = {}, []
    for row in sorted(stats, key=lambda r: (r[1], r[0])):
        run_id, t, city, values = row[0], row[1], row[2], row[3:]
        cur = open_versions.get(city)
        if cur is not None and cur["values"] == values:
            continue
        if cur is not None:
            cur["to"] = t
        v = {"city": city, "values": values, "from": t, "to": None}
        versions.append(v)
        open_versions[city] = v
    return versions


def test_staging_and_daily(spark, replayed):
    root, con, _, _ = replayed
    _same(rows_of_spark(incremental.staging_incremental(spark, root)), _norm_rows(con.sql("SELECT * FROM staging_t").fetchall()))
    _same(rows_of_spark(incremental.daily_incremental(spark, root)), _norm_rows(con.sql("SELECT * FROM daily_t").fetchall()))


def test_run_log_and_stats_by_run(spark, replayed):
    root, _, log, stats = replayed
    _same(rows_of_spark(incremental.refresh_run_log(spark, root)), _norm_rows(log))
    _same(rows_of_spark(incremental.city_stats_by_run(spark, root)), _norm_rows(stats))


def test_marts_from_incremental_daily(spark, replayed):
    root, con, _, _ = replayed
    extreme = con.sql(f"WITH daily AS (SELECT * FROM daily_t), {RANKED_CTE} SELECT * FROM extreme_days").fetchall()
    _same(rows_of_spark(incremental.extreme_days_incremental(spark, root)), _norm_rows(extreme))
    stats = con.sql(f"WITH daily AS (SELECT * FROM daily_t), {CITY_STATS_CTE} SELECT * FROM city_stats").fetchall()
    _same(rows_of_spark(incremental.incremental_refresh(spark, root)), _norm_rows(stats))
    report = con.sql(f"""WITH staging AS (SELECT * FROM staging_t), daily AS (SELECT * FROM daily_t),
        {CITY_STATS_CTE}, {RANKED_CTE.replace('FROM daily', 'FROM daily_t')},
        report AS (
            SELECT table_name, column_name, 'not_null' AS check_name, failures FROM ({_not_null_rows()})
            UNION ALL SELECT table_name, column_name, 'unique', failures FROM ({UNIQUE_ROWS})
            UNION ALL SELECT table_name, column_name, 'accepted_range', failures FROM ({_range_rows()}))
        SELECT table_name, column_name, check_name, failures, failures = 0 FROM report""").fetchall()
    _same(rows_of_spark(incremental.daily_run(spark, root)), _norm_rows(report))


def test_pending_and_stale_rows(spark, replayed):
    root, con, _, _ = replayed
    pending = con.sql(f"""WITH {RAW_CTES} SELECT * FROM raw WHERE temperature_celsius IS NOT NULL
        AND ingested_at > (SELECT MAX(ingested_at) FROM staging_t)""").fetchall()
    _same(rows_of_spark(incremental.pending_staging_rows(spark, root)), _norm_rows(pending))
    stale = con.sql("""WITH cur AS (
            SELECT city_name, observed_at, temperature_celsius,
                   COALESCE(apparent_temperature, temperature_celsius) AS apparent_temperature,
                   COALESCE(relative_humidity_pct, 0.0) AS relative_humidity_pct,
                   COALESCE(precipitation_mm, 0.0) AS precipitation_mm, COALESCE(wind_speed_kmh, 0.0) AS wind_speed_kmh,
                   ingested_at
            FROM raw_now WHERE temperature_celsius IS NOT NULL)
        SELECT s.city_name, s.observed_at,
               CASE WHEN c.city_name IS NULL THEN 'raw_temperature_null' ELSE 'values_differ' END,
               s.temperature_celsius, c.temperature_celsius
        FROM staging_t s LEFT JOIN cur c USING (city_name, observed_at)
        WHERE c.city_name IS NULL
           OR (s.temperature_celsius, s.apparent_temperature, s.relative_humidity_pct, s.precipitation_mm,
               s.wind_speed_kmh, s.ingested_at) IS DISTINCT FROM
              (c.temperature_celsius, c.apparent_temperature, c.relative_humidity_pct, c.precipitation_mm,
               c.wind_speed_kmh, c.ingested_at)""").fetchall()
    _same(rows_of_spark(incremental.stale_staged_rows(spark, root)), _norm_rows(stale))


def test_history_changes_and_as_of(spark, replayed):
    root, con, _, stats = replayed
    versions = _history(stats)
    hist = incremental.snapshot_history(spark, root)
    got = [r[:14] + r[15:] for r in rows_of_spark(hist)]
    want = _norm_rows([(v["city"], *v["values"], v["from"], v["from"], v["to"]) for v in versions])
    _same(got, want)
    ids = [r["dbt_scd_id"] for r in hist.select("dbt_scd_id").collect()]
    assert len(ids) == len(set(ids))

    runs = sorted({(r[1], r[0]) for r in stats})
    open_before, changes = set(), []
    by_run = {}
    for r in stats:
        by_run.setdefault((r[1], r[0]), []).append(r)
    last_values = {}
    for t, run_id in runs:
        present = by_run[(t, run_id)]
        new = sum(1 for r in present if r[2] not in last_values)
        changed = sum(1 for r in present if r[2] in last_values and last_values[r[2]] != r[3:])
        unchanged = len(present) - new - changed
        absent = len(open_before - {r[2] for r in present})
        changes.append((run_id, t, new, changed, unchanged, absent))
        for r in present:
            last_values[r[2]] = r[3:]
            open_before.add(r[2])
    _same(rows_of_spark(incremental.snapshot_changes(spark, root)), _norm_rows(changes))

    requests = con.sql("SELECT request_id, city_name, as_of FROM asof_requests").fetchall()
    want_lookup = []
    for request_id, city, as_of in requests:
        match = None
        if as_of is not None:
            for v in versions:
                if v["city"] == city and v["from"] <= as_of and (v["to"] is None or as_of < v["to"]):
                    match = v
        values = match["values"] if match else (None,) * 13
        want_lookup.append((request_id, city, as_of, match["from"] if match else None, *values))
    _same(rows_of_spark(incremental.as_of_lookup(spark, root)), _norm_rows(want_lookup))
