"""Expected-result SQL of the queries, for DuckDB over the landed tables registered as views.

Each constant states one query's result independently of the Spark plan, and tests compare the
two. Means are rounded with exact integer arithmetic: values are taken in millionths, and the
mean of ``n`` values summing to ``z`` millionths, rounded to hundredths halves away from zero, is
``sign(z) * ((2*|z| + n*10^4) // (2*n*10^4))``.
"""

MICRO = "CAST(ROUND({x} * 1000000) AS HUGEINT)"


def _r2_avg(x: str) -> str:
    z = f"SUM({MICRO.format(x=x)})"
    n = f"COUNT({x})"
    return (f"CAST(SIGN({z}) * ((2 * ABS({z}) + {n} * 10000) // (2 * {n} * 10000)) / 100.0 "
            f"AS DECIMAL(18,2))")


def _r2_sum(x: str) -> str:
    z = f"SUM({MICRO.format(x=x)})"
    return f"CAST(SIGN({z}) * ((2 * ABS({z}) + 10000) // 20000) / 100.0 AS DECIMAL(18,2))"


def _r2(x: str) -> str:
    return f"ROUND(CAST({x} AS DECIMAL(38,15)), 2)::DECIMAL(18,2)"


def _r2_avg_cents(x: str) -> str:
    """Rounded mean of DECIMAL(18,2) values, from their hundredths."""
    z = f"SUM(CAST({x} * 100 AS HUGEINT))"
    n = f"COUNT({x})"
    return f"CAST(SIGN({z}) * ((2 * ABS({z}) + {n}) // (2 * {n})) / 100.0 AS DECIMAL(18,2))"


REJECTED_CTE = """
rejected AS (
    SELECT batch_id,
           MIN(city_name) AS city_name,
           COUNT(DISTINCT reading_id) AS bad_rows,
           CASE WHEN BOOL_OR(length(city_name) > 100) THEN 'name_too_long'
                WHEN BOOL_OR(latitude IS NULL OR longitude IS NULL) THEN 'null_coordinate'
                ELSE 'null_observed_at' END AS reason
    FROM readings
    WHERE length(city_name) > 100 OR latitude IS NULL OR longitude IS NULL OR observed_at IS NULL
    GROUP BY batch_id
)"""

RAW_CTES = REJECTED_CTE + """,
id_offset AS (SELECT COALESCE(MAX(id), 0) AS o FROM legacy_readings),
applied AS (
    SELECT 0 AS src, ingested_at AS t, CAST(0 AS BIGINT) AS b, id AS seq, id AS new_id,
           city_name, latitude, longitude, observed_at, temperature_celsius,
           CAST(NULL AS DOUBLE) AS apparent_temperature, CAST(NULL AS DOUBLE) AS relative_humidity_pct,
           precipitation_mm, wind_speed_kmh, ingested_at
    FROM legacy_readings
    UNION ALL
    SELECT 1, ingested_at, batch_id, reading_id, (SELECT o FROM id_offset) + reading_id,
           city_name, latitude, longitude, observed_at, temperature_celsius, apparent_temperature,
           relative_humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at
    FROM readings WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
),
ordered AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY src, t, b, seq) AS first_rn,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY src DESC, t DESC, b DESC, seq DESC) AS last_rn
    FROM applied
),
raw AS (
    SELECT f.new_id AS id, f.city_name, f.latitude, f.longitude, f.observed_at,
           l.temperature_celsius, l.apparent_temperature, l.relative_humidity_pct,
           l.precipitation_mm, l.wind_speed_kmh, l.ingested_at
    FROM ordered f JOIN ordered l
      ON f.city_name = l.city_name AND f.observed_at = l.observed_at AND f.first_rn = 1 AND l.last_rn = 1
)"""

STAGING_CTE = """
staging AS (
    SELECT id AS observation_id, city_name, latitude, longitude, observed_at, temperature_celsius,
           COALESCE(apparent_temperature, temperature_celsius) AS apparent_temperature,
           COALESCE(relative_humidity_pct, 0.0) AS relative_humidity_pct,
           COALESCE(precipitation_mm, 0.0) AS precipitation_mm,
           COALESCE(wind_speed_kmh, 0.0) AS wind_speed_kmh,
           ingested_at
    FROM raw
    WHERE observed_at IS NOT NULL AND temperature_celsius IS NOT NULL
)"""

DAILY_CTE = f"""
daily AS (
    SELECT city_name, CAST(observed_at AS DATE) AS observation_date,
           {_r2_avg('temperature_celsius')} AS avg_temp_celsius,
           {_r2('MAX(temperature_celsius)')} AS max_temp_celsius,
           {_r2('MIN(temperature_celsius)')} AS min_temp_celsius,
           {_r2_avg('apparent_temperature')} AS avg_apparent_temp_celsius,
           {_r2('MAX(apparent_temperature)')} AS max_apparent_temp_celsius,
           {_r2('MIN(apparent_temperature)')} AS min_apparent_temp_celsius,
           {_r2_avg('relative_humidity_pct')} AS avg_relative_humidity_pct,
           {_r2_sum('precipitation_mm')} AS total_precipitation_mm,
           {_r2_avg('wind_speed_kmh')} AS avg_wind_speed_kmh,
           COUNT(*) AS hourly_readings
    FROM staging
    GROUP BY city_name, CAST(observed_at AS DATE)
)"""

CITY_STATS_CTE = f"""
city_stats AS (
    SELECT city_name,
           COUNT(DISTINCT observation_date) AS days_tracked,
           MIN(observation_date) AS tracking_start_date,
           MAX(observation_date) AS tracking_end_date,
           {_r2_avg_cents('avg_temp_celsius')} AS avg_temp_celsius,
           MAX(max_temp_celsius) AS all_time_max_temp_celsius,
           MIN(min_temp_celsius) AS all_time_min_temp_celsius,
           CAST(MAX(max_temp_celsius) - MIN(min_temp_celsius) AS DECIMAL(18,2)) AS temp_range_celsius,
           {_r2_avg_cents('avg_apparent_temp_celsius')} AS avg_apparent_temp_celsius,
           MAX(max_apparent_temp_celsius) AS all_time_max_apparent_temp_celsius,
           MIN(min_apparent_temp_celsius) AS all_time_min_apparent_temp_celsius,
           {_r2_avg_cents('avg_relative_humidity_pct')} AS avg_relative_humidity_pct,
           CAST(SUM(total_precipitation_mm) AS DECIMAL(18,2)) AS total_precipitation_mm,
           {_r2_avg_cents('avg_wind_speed_kmh')} AS avg_wind_speed_kmh
    FROM daily
    GROUP BY city_name
)"""

RANKED_CTE = """
ranked AS (
    SELECT *,
           RANK() OVER (PARTITION BY city_name ORDER BY max_temp_celsius DESC NULLS FIRST) AS hottest_rank,
           RANK() OVER (PARTITION BY city_name ORDER BY min_temp_celsius ASC NULLS LAST) AS coldest_rank,
           RANK() OVER (PARTITION BY city_name ORDER BY total_precipitation_mm DESC NULLS FIRST) AS wettest_rank,
           RANK() OVER (PARTITION BY city_name ORDER BY avg_relative_humidity_pct DESC NULLS FIRST) AS most_humid_rank,
           RANK() OVER (PARTITION BY city_name ORDER BY avg_wind_speed_kmh DESC NULLS FIRST) AS windiest_rank
    FROM daily
),
extreme_days AS (
    SELECT city_name, observation_date, max_temp_celsius, min_temp_celsius, max_apparent_temp_celsius,
           min_apparent_temp_celsius, avg_relative_humidity_pct, total_precipitation_mm, avg_wind_speed_kmh,
           hottest_rank, coldest_rank, wettest_rank, most_humid_rank, windiest_rank,
           LEAST(hottest_rank, coldest_rank, wettest_rank, most_humid_rank, windiest_rank) <= 5 AS is_notable_day
    FROM ranked
    WHERE LEAST(hottest_rank, coldest_rank, wettest_rank, most_humid_rank, windiest_rank) <= 5
)"""

MARTS_CTES = RAW_CTES + "," + STAGING_CTE + "," + DAILY_CTE + "," + CITY_STATS_CTE + "," + RANKED_CTE

CONFORM_RAW_SQL = f"WITH {REJECTED_CTE} SELECT batch_id, city_name, bad_rows, reason FROM rejected"

ADD_MISSING_COLUMNS_SQL = """
SELECT id, city_name, latitude, longitude, observed_at, temperature_celsius,
       CAST(NULL AS DOUBLE) AS apparent_temperature, CAST(NULL AS DOUBLE) AS relative_humidity_pct,
       precipitation_mm, wind_speed_kmh, ingested_at
FROM legacy_readings"""

RAW_TABLE_SQL = f"WITH {RAW_CTES} SELECT * FROM raw"

SURROGATE_IDS_SQL = f"WITH {RAW_CTES} SELECT city_name, observed_at, id FROM raw"

LOAD_COUNTS_SQL = f"""WITH {RAW_CTES},
first_batch AS (
    SELECT city_name, observed_at, CASE WHEN src = 1 THEN b END AS batch_id
    FROM ordered WHERE first_rn = 1
),
accepted_keys AS (
    SELECT DISTINCT batch_id, city_name, observed_at FROM readings
    WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
),
per_batch AS (
    SELECT k.batch_id, COUNT(*) AS keys, COUNT(*) FILTER (WHERE f.batch_id = k.batch_id) AS new_keys
    FROM accepted_keys k JOIN first_batch f USING (city_name, observed_at)
    GROUP BY k.batch_id
)
SELECT r.batch_id, MIN(r.city_name) AS city_name, MIN(r.ingested_at) AS ingested_at,
       COUNT(DISTINCT r.reading_id) AS rows_submitted,
       r.batch_id NOT IN (SELECT batch_id FROM rejected) AS accepted,
       COALESCE(MAX(p.new_keys), 0) AS new_keys,
       COALESCE(MAX(p.keys) - MAX(p.new_keys), 0) AS updated_keys
FROM readings r LEFT JOIN per_batch p USING (batch_id)
GROUP BY r.batch_id"""

BATCH_KEY_CONFLICTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM readings)
SELECT batch_id, city_name, observed_at, COUNT(DISTINCT reading_id) AS copies,
       MAX(reading_id) AS kept_reading_id,
       COUNT(DISTINCT (temperature_celsius, apparent_temperature, relative_humidity_pct,
                       precipitation_mm, wind_speed_kmh)) > 1 AS values_differ
FROM lines
GROUP BY batch_id, city_name, observed_at
HAVING COUNT(DISTINCT reading_id) >= 2"""

DUPLICATE_DELIVERIES_SQL = """
SELECT reading_id, MIN(batch_id) AS batch_id, MIN(city_name) AS city_name, COUNT(*) AS copies
FROM readings GROUP BY reading_id HAVING COUNT(*) >= 2"""

FRESHNESS_BY_CITY_SQL = f"""WITH {RAW_CTES}
SELECT city_name, MAX(observed_at) AS latest_observed_at, MAX(ingested_at) AS latest_ingested_at,
       COUNT(*) AS hours, COUNT(*) FILTER (WHERE observed_at > ingested_at) AS forecast_hours
FROM raw GROUP BY city_name"""

NAME_COLLISIONS_SQL = """
WITH shared AS (
    SELECT city_name, COUNT(*) AS location_count, COUNT(DISTINCT (latitude, longitude)) AS coordinate_pairs
    FROM locations GROUP BY city_name HAVING COUNT(*) >= 2
)
SELECT s.city_name, s.location_count, s.coordinate_pairs,
       (SELECT COUNT(*) FROM readings r WHERE r.city_name = s.city_name) AS readings_rows
FROM shared s"""

FORECAST_REVISIONS_SQL = f"""WITH {RAW_CTES},
forecast AS (
    SELECT city_name, observed_at, temperature_celsius,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY t, b, seq) AS rn
    FROM applied
    WHERE src = 1 AND observed_at > ingested_at AND temperature_celsius IS NOT NULL
),
errors AS (
    SELECT f.city_name, ABS(r.temperature_celsius - f.temperature_celsius) AS e
    FROM forecast f JOIN raw r USING (city_name, observed_at)
    WHERE f.rn = 1 AND r.temperature_celsius IS NOT NULL AND r.observed_at <= r.ingested_at
)
SELECT city_name, COUNT(*) AS key_count, AVG(e) AS mean_abs_error, MAX(e) AS max_abs_error
FROM errors GROUP BY city_name"""

REPLAY_BATCHES_TWICE_SQL = f"""WITH {RAW_CTES}
SELECT id, r.city_name, latitude, longitude, r.observed_at, temperature_celsius, apparent_temperature,
       relative_humidity_pct, precipitation_mm, wind_speed_kmh,
       CASE WHEN EXISTS (SELECT 1 FROM readings x WHERE x.city_name = r.city_name
                         AND x.observed_at = r.observed_at
                         AND x.batch_id NOT IN (SELECT batch_id FROM rejected))
            THEN ingested_at + INTERVAL 400 DAY ELSE ingested_at END AS ingested_at
FROM raw r"""

STAGING_TABLE_SQL = f"WITH {RAW_CTES}, {STAGING_CTE} SELECT * FROM staging"

DAILY_ROLLUP_SQL = f"WITH {RAW_CTES}, {STAGING_CTE}, {DAILY_CTE} SELECT * FROM daily"

CITY_STATS_SQL = f"WITH {MARTS_CTES} SELECT * FROM city_stats"

REFRESH_JOB_SQL = CITY_STATS_SQL

TRACKING_SPAN_SQL = f"""WITH {RAW_CTES}, {STAGING_CTE}, {DAILY_CTE}
SELECT city_name, COUNT(DISTINCT observation_date) AS days_tracked, MIN(observation_date) AS first_date,
       MAX(observation_date) AS last_date
FROM daily GROUP BY city_name"""

DAY_RANKS_SQL = f"""WITH {MARTS_CTES}
SELECT city_name, observation_date, hottest_rank, coldest_rank, wettest_rank, most_humid_rank, windiest_rank
FROM ranked"""

EXTREME_DAYS_SQL = f"WITH {MARTS_CTES} SELECT * FROM extreme_days"

NOT_NULL_CHECKS = {
    "staging": ["observation_id", "city_name", "observed_at", "temperature_celsius", "apparent_temperature",
                "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh"],
    "daily": ["city_name", "observation_date", "avg_temp_celsius", "avg_apparent_temp_celsius",
              "avg_relative_humidity_pct", "total_precipitation_mm", "hourly_readings"],
    "city_stats": ["city_name", "days_tracked", "temp_range_celsius", "avg_apparent_temp_celsius",
                   "avg_relative_humidity_pct", "total_precipitation_mm"],
    "extreme_days": ["city_name", "observation_date", "is_notable_day"],
}
RANGE_CHECKS = [
    ("staging", "relative_humidity_pct", 0, 100), ("staging", "precipitation_mm", 0, None),
    ("staging", "wind_speed_kmh", 0, None), ("daily", "avg_relative_humidity_pct", 0, 100),
    ("daily", "total_precipitation_mm", 0, None), ("daily", "hourly_readings", 1, 24),
    ("city_stats", "days_tracked", 1, None), ("city_stats", "temp_range_celsius", 0, None),
    ("city_stats", "avg_relative_humidity_pct", 0, 100), ("city_stats", "total_precipitation_mm", 0, None),
]


def _not_null_rows() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
        for t, cols in NOT_NULL_CHECKS.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _range_rows() -> str:
    parts = []
    for t, c, lo, hi in RANGE_CHECKS:
        conds = []
        if lo is not None:
            conds.append(f"{c} < {lo}")
        if hi is not None:
            conds.append(f"{c} > {hi}")
        lo_s = "NULL" if lo is None else f"{float(lo)}"
        hi_s = "NULL" if hi is None else f"{float(hi)}"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({lo_s} AS DOUBLE) AS min_value, "
            f"CAST({hi_s} AS DOUBLE) AS max_value, "
            f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(conds)})) AS failures FROM {t}")
    return "\nUNION ALL\n".join(parts)


UNIQUE_ROWS = """
SELECT 'staging' AS table_name, 'observation_id' AS column_name,
       (SELECT COUNT(*) FROM (SELECT observation_id FROM staging WHERE observation_id IS NOT NULL
                              GROUP BY observation_id HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'city_stats', 'city_name',
       (SELECT COUNT(*) FROM (SELECT city_name FROM city_stats WHERE city_name IS NOT NULL
                              GROUP BY city_name HAVING COUNT(*) > 1))"""

CHECK_NOT_NULL_SQL = f"WITH {MARTS_CTES} {_not_null_rows()}"
CHECK_RANGE_SQL = f"WITH {MARTS_CTES} {_range_rows()}"
CHECK_UNIQUE_SQL = f"WITH {MARTS_CTES} {UNIQUE_ROWS}"
QUALITY_REPORT_SQL = f"""WITH {MARTS_CTES},
report AS (
    SELECT table_name, column_name, 'not_null' AS check_name, failures FROM ({_not_null_rows()})
    UNION ALL
    SELECT table_name, column_name, 'unique', failures FROM ({UNIQUE_ROWS})
    UNION ALL
    SELECT table_name, column_name, 'accepted_range', failures FROM ({_range_rows()})
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM report"""

TRACKED_LOCATIONS_SQL = """
SELECT location_id, city_name, latitude, longitude, past_days,
       CASE WHEN length(city_name) > 100 THEN 'name_too_long'
            WHEN latitude < -90 OR latitude > 90 THEN 'latitude_out_of_range'
            WHEN longitude < -180 OR longitude > 180 THEN 'longitude_out_of_range' END AS problem
FROM locations"""

REQUEST_PLAN_SQL = """
SELECT location_id, city_name, latitude, longitude,
       'temperature_2m,apparent_temperature,relative_humidity_2m,precipitation,wind_speed_10m' AS hourly,
       CAST(COALESCE(past_days, 7) AS INTEGER) AS past_days, 1 AS forecast_days, 'UTC' AS timezone
FROM locations
WHERE length(city_name) <= 100 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"""

ATTEMPTS_CTE = """
attempts AS (SELECT DISTINCT * FROM fetch_attempts),
per_fetch AS (
    SELECT fetch_id, COUNT(*) AS attempts,
           COUNT(*) FILTER (WHERE status_code = 429) AS rate_limited,
           ARG_MAX(status_code, attempt_no) AS last_status,
           MIN(attempt_no) AS min_no, MAX(attempt_no) AS max_no, COUNT(DISTINCT attempt_no) AS distinct_no,
           COUNT(*) FILTER (WHERE status_code = 200 AND attempt_no < (SELECT MAX(a2.attempt_no) FROM attempts a2
                                                                     WHERE a2.fetch_id = attempts.fetch_id)) AS early_ok
    FROM attempts GROUP BY fetch_id
)"""

FETCH_OUTCOMES_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT f.fetch_id, f.city_name, COALESCE(p.attempts, 0) AS attempts, COALESCE(p.rate_limited, 0) AS rate_limited,
       p.last_status, COALESCE(p.last_status = 200, FALSE) AS succeeded,
       COALESCE(p.attempts BETWEEN 1 AND 5 AND p.min_no = 1 AND p.max_no = p.attempts
                AND p.distinct_no = p.attempts AND p.early_ok = 0, FALSE) AS policy_ok
FROM fetches f LEFT JOIN per_fetch p USING (fetch_id)"""

BACKOFF_AUDIT_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT a.attempt_id, a.fetch_id, a.attempt_no,
       CASE WHEN p.attempt_id IS NOT NULL THEN
            (epoch_us(a.started_at) - epoch_us(p.started_at) - COALESCE(p.elapsed_ms * 1000, 30000000)) / 1e6 END
           AS gap_seconds,
       CASE WHEN p.attempt_id IS NOT NULL THEN LEAST(60.0, GREATEST(1.0, POW(2.0, a.attempt_no - 2))) END AS expected_wait,
       CASE WHEN p.attempt_id IS NOT NULL THEN
            (epoch_us(a.started_at) - epoch_us(p.started_at) - COALESCE(p.elapsed_ms * 1000, 30000000)) / 1e6
            >= LEAST(60.0, GREATEST(1.0, POW(2.0, a.attempt_no - 2))) END AS wait_ok
FROM attempts a LEFT JOIN attempts p ON p.fetch_id = a.fetch_id AND p.attempt_no = a.attempt_no - 1
WHERE a.attempt_no > 1"""

PARSED_CTES = """
fetch_status AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN NOT COALESCE(json_valid(body), FALSE) OR json_type(body) <> 'OBJECT' THEN 'corrupt'
                WHEN json_type(body, '$.hourly') IS NULL OR json_type(body, '$.hourly') = 'NULL' THEN 'no_hourly'
                ELSE 'parsed' END AS status
    FROM fetches
),
parsed AS (
    SELECT fetch_id, run_id, city_name, latitude, longitude, requested_at, status,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS times,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temperature_2m,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.apparent_temperature') AS DOUBLE[]) END AS apparent_temperature,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) END AS relative_humidity_2m,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.precipitation') AS DOUBLE[]) END AS precipitation,
           CASE WHEN status = 'parsed' THEN CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) END AS wind_speed_10m
    FROM fetch_status
),
lengths AS (
    SELECT *, LEAST(COALESCE(len(times), 0), COALESCE(len(temperature_2m), 0), COALESCE(len(apparent_temperature), 0),
                    COALESCE(len(relative_humidity_2m), 0), COALESCE(len(precipitation), 0),
                    COALESCE(len(wind_speed_10m), 0)) AS n
    FROM parsed
),
hours AS (
    SELECT l.fetch_id, CAST(i AS INTEGER) AS hour_index, l.city_name, l.latitude, l.longitude, l.requested_at,
           l.times[i] AS time_text, l.temperature_2m[i] AS temperature_2m,
           l.apparent_temperature[i] AS apparent_temperature, l.relative_humidity_2m[i] AS relative_humidity_2m,
           l.precipitation[i] AS precipitation, l.wind_speed_10m[i] AS wind_speed_10m
    FROM lengths l, range(1, l.n + 1) AS r(i)
    WHERE l.status = 'parsed' AND l.n > 0
),
bad_hours AS (
    SELECT fetch_id, COUNT(*) AS bad
    FROM hours
    WHERE temperature_2m IS NOT NULL
      AND (NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
           OR TRY_STRPTIME(time_text, '%Y-%m-%dT%H:%M') IS NULL OR time_text IS NULL)
    GROUP BY fetch_id
),
failures AS (
    SELECT p.fetch_id, p.city_name,
           CASE WHEN p.status = 'no_body' THEN 'request_failed'
                WHEN p.status = 'corrupt' THEN 'corrupt_body'
                WHEN b.bad > 0 THEN 'bad_timestamp' END AS reason,
           CASE WHEN p.status = 'parsed' AND b.bad > 0 THEN b.bad ELSE 0 END AS bad_rows
    FROM parsed p LEFT JOIN bad_hours b USING (fetch_id)
),
records AS (
    SELECT h.fetch_id, h.hour_index, h.requested_at, h.city_name, h.latitude, h.longitude,
           CAST(STRPTIME(h.time_text, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS observed_at,
           h.temperature_2m AS temperature_celsius,
           CASE WHEN h.apparent_temperature IS NULL OR h.apparent_temperature = 0.0 THEN h.temperature_2m
                ELSE h.apparent_temperature END AS apparent_temperature,
           COALESCE(h.relative_humidity_2m, 0.0) AS relative_humidity_pct,
           COALESCE(h.precipitation, 0.0) AS precipitation_mm,
           COALESCE(h.wind_speed_10m, 0.0) AS wind_speed_kmh
    FROM hours h
    WHERE h.temperature_2m IS NOT NULL
      AND h.fetch_id NOT IN (SELECT fetch_id FROM failures WHERE reason IS NOT NULL)
)"""

PARSE_PAYLOAD_SQL = f"""WITH {PARSED_CTES}
SELECT fetch_id, status, times, temperature_2m, apparent_temperature, relative_humidity_2m, precipitation,
       wind_speed_10m FROM parsed"""

UNZIP_HOURLY_SQL = f"""WITH {PARSED_CTES}
SELECT fetch_id, hour_index, city_name, latitude, longitude, time_text, temperature_2m, apparent_temperature,
       relative_humidity_2m, precipitation, wind_speed_10m FROM hours"""

TRUNCATED_PAYLOADS_SQL = f"""WITH {PARSED_CTES},
lens AS (
    SELECT fetch_id, city_name,
           (times IS NOT NULL)::INT + (temperature_2m IS NOT NULL)::INT + (apparent_temperature IS NOT NULL)::INT
           + (relative_humidity_2m IS NOT NULL)::INT + (precipitation IS NOT NULL)::INT
           + (wind_speed_10m IS NOT NULL)::INT AS arrays_present,
           [COALESCE(len(times), 0), COALESCE(len(temperature_2m), 0), COALESCE(len(apparent_temperature), 0),
            COALESCE(len(relative_humidity_2m), 0), COALESCE(len(precipitation), 0),
            COALESCE(len(wind_speed_10m), 0)] AS l
    FROM parsed WHERE status = 'parsed'
)
SELECT fetch_id, city_name, arrays_present, CAST(list_min(l) AS INTEGER) AS shortest,
       CAST(list_max(l) AS INTEGER) AS longest, CAST(list_max(l) - list_min(l) AS INTEGER) AS hours_lost
FROM lens WHERE list_min(l) <> list_max(l)"""

ISOLATE_FAILURES_SQL = f"""WITH {PARSED_CTES}
SELECT fetch_id, city_name, reason, bad_rows FROM failures WHERE reason IS NOT NULL"""

OBSERVATION_RECORDS_SQL = f"""WITH {PARSED_CTES}
SELECT fetch_id, city_name, latitude, longitude, observed_at, temperature_celsius, apparent_temperature,
       relative_humidity_pct, precipitation_mm, wind_speed_kmh FROM records"""

FETCH_FACTS_CTE = f"""{PARSED_CTES}, {ATTEMPTS_CTE},
facts AS (
    SELECT p.fetch_id, p.run_id, p.city_name,
           COALESCE(a.attempts, 0) AS attempts, COALESCE(a.rate_limited, 0) AS rate_limited,
           CASE WHEN f.reason IS NOT NULL THEN 1 ELSE 0 END AS failed,
           (SELECT COUNT(*) FROM records r WHERE r.fetch_id = p.fetch_id) AS observations
    FROM parsed p LEFT JOIN per_fetch a USING (fetch_id) LEFT JOIN failures f USING (fetch_id)
)"""

INGEST_METRICS_SQL = f"""WITH {FETCH_FACTS_CTE}
SELECT city_name, SUM(attempts) AS requests, SUM(rate_limited) AS rate_limited, SUM(failed) AS failed_fetches,
       SUM(observations) AS observations FROM facts GROUP BY city_name
UNION ALL
SELECT NULL, SUM(attempts), SUM(rate_limited), SUM(failed), SUM(observations) FROM facts"""

INGEST_METRICS_BY_RUN_SQL = f"""WITH {FETCH_FACTS_CTE}
SELECT run_id, COUNT(*) AS fetches, SUM(attempts) AS requests, SUM(rate_limited) AS rate_limited,
       SUM(failed) AS failed_fetches, SUM(observations) AS observations FROM facts GROUP BY run_id"""

INGEST_RAW_CTE = f"""{PARSED_CTES},
ingest_ordered AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY requested_at, fetch_id, hour_index) AS first_rn,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY requested_at DESC, fetch_id DESC,
                              hour_index DESC) AS last_rn
    FROM records
),
raw AS (
    SELECT f.fetch_id * 1048576 + f.hour_index AS id, f.city_name, f.latitude, f.longitude, f.observed_at,
           l.temperature_celsius, l.apparent_temperature, l.relative_humidity_pct, l.precipitation_mm,
           l.wind_speed_kmh, l.requested_at AS ingested_at
    FROM ingest_ordered f JOIN ingest_ordered l
      ON f.city_name = l.city_name AND f.observed_at = l.observed_at AND f.first_rn = 1 AND l.last_rn = 1
)"""

INGEST_JOB_SQL = f"WITH {INGEST_RAW_CTE} SELECT * FROM raw"

END_TO_END_REFRESH_SQL = (
    f"WITH {INGEST_RAW_CTE}, {STAGING_CTE}, {DAILY_CTE}, {CITY_STATS_CTE}, {RANKED_CTE} SELECT * FROM extreme_days"
)

SYNC_COLUMNS_SQL = f"""WITH {RAW_CTES}, {STAGING_CTE},
legacy_ordered AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY t, seq) AS lfirst,
           ROW_NUMBER() OVER (PARTITION BY city_name, observed_at ORDER BY t DESC, seq DESC) AS llast
    FROM applied WHERE src = 0
),
run1 AS (
    SELECT f.new_id AS observation_id, f.city_name, f.latitude, f.longitude, f.observed_at,
           l.temperature_celsius, CAST(NULL AS DOUBLE) AS apparent_temperature,
           CAST(NULL AS DOUBLE) AS relative_humidity_pct, COALESCE(l.precipitation_mm, 0.0) AS precipitation_mm,
           COALESCE(l.wind_speed_kmh, 0.0) AS wind_speed_kmh, l.ingested_at
    FROM legacy_ordered f JOIN legacy_ordered l
      ON f.city_name = l.city_name AND f.observed_at = l.observed_at AND f.lfirst = 1 AND l.llast = 1
    WHERE l.temperature_celsius IS NOT NULL
),
run2 AS (
    SELECT * FROM staging
    WHERE (SELECT MAX(ingested_at) FROM run1) IS NULL OR ingested_at > (SELECT MAX(ingested_at) FROM run1)
)
SELECT * FROM run1 WHERE observation_id NOT IN (SELECT observation_id FROM run2)
UNION ALL
SELECT * FROM run2"""

FETCH_AND_LOAD_SQL = f"""WITH
calls AS (
    SELECT fetch_id, status_code, ROW_NUMBER() OVER (PARTITION BY fetch_id ORDER BY attempt_no, attempt_id) AS turn
    FROM (SELECT DISTINCT * FROM fetch_attempts)
),
fetches AS (
    SELECT f.fetch_id, f.run_id, l.city_name, l.latitude, l.longitude, f.requested_at,
           CASE WHEN f.fetch_id IN (SELECT fetch_id FROM calls WHERE status_code = 200 AND turn <= 5)
                 AND json_valid(f.body) AND json_type(f.body) = 'OBJECT' THEN f.body END AS body
    FROM main.fetches f JOIN locations l USING (location_id)
    WHERE length(l.city_name) <= 100 AND l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
),
{INGEST_RAW_CTE} SELECT * FROM raw"""

# The daily table after a refresh under the old columns and one under the current ones.
SCHEMA_CHANGE_REFRESH_SQL = f"""WITH staged AS ({SYNC_COLUMNS_SQL}),
legacy_staging AS (
    SELECT city_name, observed_at, ARG_MAX(STRUCT_PACK(t := temperature_celsius, p := precipitation_mm, w := wind_speed_kmh),
                                           (ingested_at, id)) AS l
    FROM legacy_readings GROUP BY city_name, observed_at
),
old_daily AS (
    SELECT * FROM (WITH staging AS (
        SELECT city_name, observed_at, l.t AS temperature_celsius, CAST(NULL AS DOUBLE) AS apparent_temperature,
               CAST(NULL AS DOUBLE) AS relative_humidity_pct, COALESCE(l.p, 0.0) AS precipitation_mm, COALESCE(l.w, 0.0) AS wind_speed_kmh
        FROM legacy_staging WHERE l.t IS NOT NULL), {DAILY_CTE} SELECT * FROM daily)
),
new_daily AS (SELECT * FROM (WITH staging AS (SELECT * FROM staged), {DAILY_CTE} SELECT * FROM daily)),
start AS (SELECT MAX(observation_date) - 1 AS day FROM old_daily)
SELECT * FROM old_daily WHERE observation_date < (SELECT day FROM start)
UNION ALL
SELECT * FROM new_daily WHERE COALESCE(observation_date >= (SELECT day FROM start), TRUE)"""

_MEASURES = ["temperature_celsius", "apparent_temperature", "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh"]
RAW_CHANGES_SQL = f"""WITH {RAW_CTES},
per_batch AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY city_name, observed_at, src, t, b ORDER BY seq DESC) AS rn FROM applied
),
versions AS (
    SELECT *, LAG(src) OVER w IS NULL AS is_new, {", ".join(f"LAG({m}) OVER w AS old_{m}" for m in _MEASURES)}
    FROM per_batch WHERE rn = 1 OR src = 0 WINDOW w AS (PARTITION BY city_name, observed_at ORDER BY src, t, b, seq)
),
differing AS (
    SELECT *, list_filter([{", ".join(f"CASE WHEN is_new OR {m} IS DISTINCT FROM old_{m} THEN '{m}' END" for m in _MEASURES)}],
                          lambda x: x IS NOT NULL) AS changed
    FROM versions WHERE src = 1
)
SELECT b AS batch_id, city_name, observed_at, t AS ingested_at, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change, changed,
       {", ".join(_MEASURES)}
FROM differing WHERE len(changed) > 0"""

MONTHLY_REPORT_SQL = f"""WITH {RAW_CTES}, {STAGING_CTE}, {DAILY_CTE},
months AS (
    SELECT city_name, CAST(date_trunc('month', observation_date) AS DATE) AS month, COUNT(*) AS days,
           {_r2_avg_cents('avg_temp_celsius')} AS mean_temp, MAX(max_temp_celsius) AS hottest, MIN(min_temp_celsius) AS coldest,
           CAST(SUM(total_precipitation_mm) AS DECIMAL(18,2)) AS rain, COUNT(*) FILTER (WHERE total_precipitation_mm > 0) AS wet_days
    FROM daily GROUP BY ALL
)
SELECT m.city_name, m.month, m.days, day(last_day(m.month)) - m.days AS missing_days, m.mean_temp AS avg_temp_celsius,
       m.mean_temp - p.mean_temp AS change_celsius,
       CASE WHEN m.mean_temp IS NOT NULL THEN 1 + (SELECT COUNT(*) FROM months o WHERE o.month = m.month AND o.mean_temp > m.mean_temp) END AS warmth_rank,
       m.hottest AS max_temp_celsius,
       (SELECT MIN(observation_date) FROM daily d WHERE d.city_name = m.city_name AND date_trunc('month', d.observation_date) = m.month
                                                    AND d.max_temp_celsius = m.hottest) AS hottest_date,
       m.coldest AS min_temp_celsius,
       (SELECT MIN(observation_date) FROM daily d WHERE d.city_name = m.city_name AND date_trunc('month', d.observation_date) = m.month
                                                    AND d.min_temp_celsius = m.coldest) AS coldest_date,
       m.rain AS total_precipitation_mm, m.wet_days
FROM months m LEFT JOIN months p ON p.city_name = m.city_name AND p.month = m.month - INTERVAL 1 MONTH"""

COVERAGE_GAPS_SQL = f"""WITH {RAW_CTES}
SELECT city_name, CAST(observed_at AS DATE) AS observation_date,
       COUNT(DISTINCT date_trunc('hour', observed_at)) AS hours_present,
       24 - COUNT(DISTINCT date_trunc('hour', observed_at)) AS hours_missing
FROM raw GROUP BY city_name, CAST(observed_at AS DATE)
HAVING COUNT(DISTINCT date_trunc('hour', observed_at)) < 24"""

MEND_OUT_OF_RANGE_SQL = f"""WITH {RAW_CTES},
measured AS (
    SELECT city_name, observed_at, src, b, last_rn, 'relative_humidity_pct' AS measure, relative_humidity_pct AS v, 100 AS most FROM ordered
    UNION ALL SELECT city_name, observed_at, src, b, last_rn, 'precipitation_mm', precipitation_mm, NULL FROM ordered
    UNION ALL SELECT city_name, observed_at, src, b, last_rn, 'wind_speed_kmh', wind_speed_kmh, NULL FROM ordered
),
judged AS (SELECT *, isnan(v) OR v < 0 OR COALESCE(v > most, FALSE) AS bad FROM measured WHERE v IS NOT NULL),
valid AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY city_name, observed_at, measure ORDER BY last_rn) AS nearest FROM judged WHERE NOT bad
)
SELECT j.city_name, j.observed_at, j.measure, j.v AS bad_value, g.v AS mended_value,
       CASE WHEN g.src = 1 THEN g.b END AS source_batch_id
FROM judged j LEFT JOIN valid g
  ON g.city_name = j.city_name AND g.observed_at = j.observed_at AND g.measure = j.measure AND g.nearest = 1
WHERE j.bad AND j.last_rn = 1"""

STREAMING_INGEST_SQL = INGEST_JOB_SQL
STREAMING_UPSERT_SQL = RAW_TABLE_SQL
STREAMING_DAILY_SQL = DAILY_ROLLUP_SQL

# Query name -> expected-result SQL.
EXPECTED_SQL = {
    "raw_changes": RAW_CHANGES_SQL,
    "mend_out_of_range": MEND_OUT_OF_RANGE_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "fetch_and_load": FETCH_AND_LOAD_SQL,
    "schema_change_refresh": SCHEMA_CHANGE_REFRESH_SQL,
    "conform_raw": CONFORM_RAW_SQL,
    "add_missing_columns": ADD_MISSING_COLUMNS_SQL,
    "raw_table": RAW_TABLE_SQL,
    "surrogate_ids": SURROGATE_IDS_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "batch_key_conflicts": BATCH_KEY_CONFLICTS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "replay_batches_twice": REPLAY_BATCHES_TWICE_SQL,
    "freshness_by_city": FRESHNESS_BY_CITY_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "forecast_revisions": FORECAST_REVISIONS_SQL,
    "staging_table": STAGING_TABLE_SQL,
    "daily_rollup": DAILY_ROLLUP_SQL,
    "city_stats": CITY_STATS_SQL,
    "refresh_job": REFRESH_JOB_SQL,
    "tracking_span": TRACKING_SPAN_SQL,
    "day_ranks": DAY_RANKS_SQL,
    "extreme_days": EXTREME_DAYS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_range": CHECK_RANGE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "tracked_locations": TRACKED_LOCATIONS_SQL,
    "request_plan": REQUEST_PLAN_SQL,
    "fetch_outcomes": FETCH_OUTCOMES_SQL,
    "backoff_audit": BACKOFF_AUDIT_SQL,
    "parse_payload": PARSE_PAYLOAD_SQL,
    "unzip_hourly": UNZIP_HOURLY_SQL,
    "truncated_payloads": TRUNCATED_PAYLOADS_SQL,
    "isolate_failures": ISOLATE_FAILURES_SQL,
    "observation_records": OBSERVATION_RECORDS_SQL,
    "ingest_metrics": INGEST_METRICS_SQL,
    "ingest_metrics_by_run": INGEST_METRICS_BY_RUN_SQL,
    "ingest_job": INGEST_JOB_SQL,
    "end_to_end_refresh": END_TO_END_REFRESH_SQL,
    "coverage_gaps": COVERAGE_GAPS_SQL,
    "sync_columns": SYNC_COLUMNS_SQL,
}
