"""A run-by-run replay of the scheduled incremental refresh in DuckDB, the slow obvious way.

Each load run rebuilds the raw table from the rows visible at its finish time, then applies the
staging and daily rules with real DELETE and INSERT statements. Used to check the set-based replay.
"""

from __future__ import annotations

from hourfold.plans.sql import RAW_CTES, STAGING_CTE, DAILY_CTE, CITY_STATS_CTE
from tests.compare import duck


def _raw_sql(until: str) -> str:
    visible = RAW_CTES.replace("FROM readings", f"FROM (SELECT * FROM readings WHERE ingested_at <= TIMESTAMP '{until}')")
    return f"WITH {visible} SELECT * FROM raw"


def replay(root: str):
    con = duck(root)
    runs = con.sql("SELECT run_id, finished_at, full_refresh FROM load_runs ORDER BY finished_at, run_id").fetchall()
    log, stats = [], []
    for i, (run_id, finished, full_refresh) in enumerate(runs):
        con.sql(f"CREATE OR REPLACE TABLE raw_now AS {_raw_sql(finished.isoformat(sep=' '))}")
        staging_sql = f"WITH raw AS (SELECT * FROM raw_now), {STAGING_CTE} SELECT * FROM staging"
        empty = i > 0 and con.sql("SELECT COUNT(*) FROM staging_t").fetchall()[0][0] == 0
        if i == 0 or full_refresh or empty:
            con.sql(f"CREATE OR REPLACE TABLE staging_t AS {staging_sql}")
            n_staged = con.sql("SELECT COUNT(*) FROM staging_t").fetchall()[0][0]
            con.sql(f"CREATE OR REPLACE TABLE daily_t AS WITH staging AS (SELECT * FROM staging_t), {DAILY_CTE} SELECT * FROM daily")
            n_daily = con.sql("SELECT COUNT(*) FROM daily_t").fetchall()[0][0]
            log.append((run_id, finished, True, None, n_staged, None, n_daily))
        else:
            mark = con.sql("SELECT MAX(ingested_at) FROM staging_t").fetchall()[0][0]
            con.sql(f"CREATE OR REPLACE TABLE batch_t AS SELECT * FROM ({staging_sql}) WHERE ingested_at > TIMESTAMP '{mark.isoformat(sep=' ')}'")
            con.sql("DELETE FROM staging_t WHERE observation_id IN (SELECT observation_id FROM batch_t)")
            con.sql("INSERT INTO staging_t SELECT * FROM batch_t")
            n_staged = con.sql("SELECT COUNT(*) FROM batch_t").fetchall()[0][0]
            start = con.sql("SELECT MAX(observation_date) - INTERVAL 1 DAY FROM daily_t").fetchall()[0][0]
            start_d = start.date() if hasattr(start, "date") else start
            con.sql(f"""CREATE OR REPLACE TABLE dbatch_t AS WITH staging AS (
                        SELECT * FROM staging_t WHERE CAST(observed_at AS DATE) >= DATE '{start_d.isoformat()}'),
                        {DAILY_CTE} SELECT * FROM daily""")
            con.sql("DELETE FROM daily_t WHERE (city_name, observation_date) IN (SELECT city_name, observation_date FROM dbatch_t)")
            con.sql("INSERT INTO daily_t SELECT * FROM dbatch_t")
            n_daily = con.sql("SELECT COUNT(*) FROM dbatch_t").fetchall()[0][0]
            log.append((run_id, finished, False, mark, n_staged, start_d, n_daily))
        for row in con.sql(f"WITH daily AS (SELECT * FROM daily_t), {CITY_STATS_CTE} SELECT * FROM city_stats").fetchall():
            stats.append((run_id, finished) + tuple(row))
    return con, log, stats
