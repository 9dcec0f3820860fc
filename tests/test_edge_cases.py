"""Operator semantics on small rows built here; every input below is made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from hourfold.operators import quality
from hourfold.operators.conform import rejected_batches
from hourfold.operators.observations import isolate_failures, observation_records
from hourfold.operators.ranking import day_ranks, extreme_days
from hourfold.operators.rollup import city_stats, daily_rollup
from hourfold.operators.schema_evolution import add_missing_columns
from hourfold.operators.staging import staging_rows
from hourfold.operators.upsert import fetch_rows, merge_rows, stored_rows, batch_rows
from hourfold.schemas import CITY_STATS_COLUMNS, INPUT_SCHEMAS, RAW_SCHEMA
from hourfold.sources.payloads import parse_payload

T0 = dt.datetime(2024, 1, 1, 12, 0)


def fetches(spark, bodies):
    rows = [(i + 1, 1, i + 1, city, 40.0, -74.0, T0 + dt.timedelta(minutes=i), 7, 1, body)
            for i, (city, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["fetches"])


def body(times, temp, app, hum, precip, wind, drop=()):
    hourly = {"time": times, "temperature_2m": temp, "apparent_temperature": app,
              "relative_humidity_2m": hum, "precipitation": precip, "wind_speed_10m": wind}
    for k in drop:
        hourly.pop(k)
    return json.dumps({"latitude": 40.0, "longitude": -74.0, "hourly": hourly})


FROSTY_EVENING = body(["2024-03-09T20:00", "2024-03-09T21:00", "2024-03-09T22:00", "2024-03-09T23:00"],
                      [4.4, None, -3.2, -1.8], [1.5, 0.3, -6.0, -3.6], [61, 66, 64, None], [0.4, 7.0, 0.25, 0.0], [12.3, 9.9, 6.6, None])


def test_payload_with_gaps_to_daily_and_marts(spark):
    parsed = parse_payload(fetches(spark, [("Quillport", FROSTY_EVENING)]))
    obs = observation_records(parsed, carry=["requested_at"])
    rows = obs.orderBy("observed_at").collect()
    assert len(rows) == 3
    assert rows[0].relative_humidity_pct == 61.0 and rows[2].wind_speed_kmh == 0.0
    raw = merge_rows(fetch_rows(obs))
    daily = daily_rollup(staging_rows(raw)).collect()[0]
    assert (daily.avg_temp_celsius, daily.max_temp_celsius, daily.min_temp_celsius) == (
        Decimal("-0.20"), Decimal("4.40"), Decimal("-3.20"))
    assert (daily.avg_apparent_temp_celsius, daily.max_apparent_temp_celsius, daily.min_apparent_temp_celsius) == (
        Decimal("-2.70"), Decimal("1.50"), Decimal("-6.00"))
    assert (daily.avg_relative_humidity_pct, daily.total_precipitation_mm, daily.avg_wind_speed_kmh,
            daily.hourly_readings) == (Decimal("41.67"), Decimal("0.65"), Decimal("6.30"), 3)
    d = daily_rollup(staging_rows(raw))
    assert city_stats(d).collect()[0].temp_range_celsius == Decimal("7.60")
    ranks = day_ranks(d).collect()[0]
    assert (ranks.hottest_rank, ranks.coldest_rank, ranks.wettest_rank, ranks.most_humid_rank,
            ranks.windiest_rank) == (1, 1, 1, 1, 1)


def test_empty_and_truncated_arrays(spark):
    empty = body([], [], [], [], [], [])
    two_winds = body(["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"], [1.0, 2.0, 3.0],
                     [1.0, 2.0, 3.0], [50, 50, 50], [0.0, 0.0, 0.0], [4.0, 5.0])
    no_wind = body(["2024-01-01T00:00"], [1.0], [1.0], [50], [0.0], [4.0], drop=["wind_speed_10m"])
    parsed = parse_payload(fetches(spark, [("A", empty), ("B", two_winds), ("C", no_wind)]))
    counts = {r.city_name: r["count"] for r in observation_records(parsed).groupBy("city_name").count().collect()}
    assert counts == {"B": 2}


def test_feels_like_zero_is_replaced_at_ingest_but_kept_in_staging(spark):
    zero = body(["2024-01-01T00:00"], [3.0], [0.0], [50], [0.0], [1.0])
    obs = observation_records(parse_payload(fetches(spark, [("Z", zero)]))).collect()[0]
    assert obs.apparent_temperature == 3.0
    raw = spark.createDataFrame([(1, "Z", 1.0, 1.0, T0, 3.0, 0.0, None, None, None, T0)], RAW_SCHEMA)
    st = staging_rows(raw).collect()[0]
    assert st.apparent_temperature == 0.0 and st.relative_humidity_pct == 0.0


def test_bad_timestamp_fails_only_its_fetch(spark):
    bad = body(["2024-01-01T00:00", "2024-01-01 01:00"], [1.0, 2.0], [1.0, 2.0], [50, 50], [0.0, 0.0], [1.0, 1.0])
    good = body(["2024-01-01T00:00"], [1.0], [1.0], [50], [0.0], [1.0])
    parsed = parse_payload(fetches(spark, [("A", bad), ("B", good), ("C", None), ("D", '{"hourly": [1, 2')]))
    failures = {r.city_name: (r.reason, r.bad_rows) for r in isolate_failures(parsed).collect()}
    assert failures == {"A": ("bad_timestamp", 1), "C": ("request_failed", 0), "D": ("corrupt_body", 0)}
    assert [r.city_name for r in observation_records(parsed).collect()] == ["B"]


def test_upsert_keeps_id_and_coordinates_and_overwrites_with_nulls(spark):
    legacy = spark.createDataFrame([(7, "K", 1.0, 2.0, T0, 5.0, 0.1, 3.0, T0)], INPUT_SCHEMAS["legacy_readings"])
    later = T0 + dt.timedelta(days=1)
    readings = spark.createDataFrame(
        [(100, 9, "K", 9.0, 9.0, T0, 6.0, 5.5, 40.0, 0.2, None, later),
         (101, 9, "N", 9.0, 9.0, T0, 1.0, 1.0, 40.0, 0.0, 1.0, later)],
        INPUT_SCHEMAS["readings"])
    rows = stored_rows(add_missing_columns(legacy, RAW_SCHEMA)).unionByName(batch_rows(readings, F.lit(1000).cast("long")))
    raw = {r.city_name: r for r in merge_rows(rows).collect()}
    k = raw["K"]
    assert (k.id, k.latitude, k.longitude, k.temperature_celsius, k.wind_speed_kmh, k.ingested_at) == (
        7, 1.0, 2.0, 6.0, None, later)
    assert raw["N"].id == 1101


def test_city_mean_is_mean_of_daily_means(spark):
    rows = [(1, "M", 0.0, 0.0, dt.datetime(2024, 1, 1, 0), 10.0, None, None, None, None, T0)]
    rows += [(2 + h, "M", 0.0, 0.0, dt.datetime(2024, 1, 2, h), 20.0, None, None, None, None, T0) for h in range(3)]
    stats = city_stats(daily_rollup(staging_rows(spark.createDataFrame(rows, RAW_SCHEMA)))).collect()[0]
    assert stats.avg_temp_celsius == Decimal("15.00") and stats.days_tracked == 2


def test_ties_keep_every_dry_day(spark):
    rows = [(d, "W", 0.0, 0.0, dt.datetime(2024, 1, d, 0), float(d), None, None, 5.0 if d in (3, 7) else 0.0,
             float(d), T0) for d in range(1, 11)]
    daily = daily_rollup(staging_rows(spark.createDataFrame(rows, RAW_SCHEMA)))
    ranks = {r.observation_date.day: r.wettest_rank for r in day_ranks(daily).collect()}
    assert sorted(ranks[d] for d in ranks if d not in (3, 7)) == [3] * 8
    assert extreme_days(daily).count() == 10
    assert extreme_days(daily).where(~F.col("is_notable_day")).count() == 0


def test_rounding_is_half_away_from_zero_on_exact_decimals(spark):
    rows = []
    for i, (city, values) in enumerate([("P", [0.125]), ("N", [-0.125]), ("Q", [1.0, 1.01])]):
        for j, v in enumerate(values):
            rows.append((10 * i + j, city, 0.0, 0.0, dt.datetime(2024, 1, 1, j), v, None, None, None, None, T0))
    got = {r.city_name: r.avg_temp_celsius for r in daily_rollup(staging_rows(spark.createDataFrame(rows, RAW_SCHEMA))).collect()}
    assert got == {"P": Decimal("0.13"), "N": Decimal("-0.13"), "Q": Decimal("1.01")}


def _stats(spark, rows):
    schema = ("city_name string, days_tracked bigint, tracking_start_date date, tracking_end_date date, "
              + ", ".join(f"{c} decimal(18,2)" for c in CITY_STATS_COLUMNS[4:]))
    full = [(c, n, dt.date(2024, 1, 1), dt.date(2024, 1, 2)) + (v,) * 10 for c, n, v in rows]
    return spark.createDataFrame(full, schema)


def test_quality_checks_count_failures(spark):
    st = spark.createDataFrame(
        [(1, "A", 0.0, 0.0, T0, 1.0, 1.0, 100.0, 0.0, 0.0, T0),
         (1, "A", 0.0, 0.0, T0, 1.0, 1.0, 100.01, 0.0, 0.0, T0),
         (1, None, 0.0, 0.0, T0, 1.0, 1.0, 50.0, 0.0, 0.0, T0)],
        "observation_id long, city_name string, latitude double, longitude double, observed_at timestamp_ntz, "
        "temperature_celsius double, apparent_temperature double, relative_humidity_pct double, "
        "precipitation_mm double, wind_speed_kmh double, ingested_at timestamp_ntz")
    daily = daily_rollup(st.where(F.col("city_name").isNotNull()))
    tables = {"staging": st, "daily": daily, "city_stats": city_stats(daily), "extreme_days": extreme_days(daily)}
    report = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.quality_report(tables).collect()}
    assert len(report) == 36
    assert report[("staging", "city_name", "not_null")] == 1
    assert report[("staging", "observation_id", "unique")] == 1
    assert report[("staging", "relative_humidity_pct", "accepted_range")] == 1


def test_whole_batches_are_rejected(spark):
    readings = spark.createDataFrame(
        [(1, 5, "x" * 101, 1.0, 1.0, T0, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
         (2, 5, "x" * 101, None, 1.0, T0, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
         (2, 5, "x" * 101, None, 1.0, T0, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
         (3, 6, "é" * 100, 1.0, 1.0, T0, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
         (4, 7, "B", 1.0, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0, T0)],
        INPUT_SCHEMAS["readings"])
    got = {r.batch_id: (r.bad_rows, r.reason) for r in rejected_batches(readings).collect()}
    assert got == {5: (2, "name_too_long"), 7: (1, "null_observed_at")}


def test_add_missing_columns_is_repeatable(spark):
    legacy = spark.createDataFrame([(7, "K", 1.0, 2.0, T0, 5.0, 0.1, 3.0, T0)], INPUT_SCHEMAS["legacy_readings"])
    once = add_missing_columns(legacy, RAW_SCHEMA)
    twice = add_missing_columns(once, RAW_SCHEMA)
    assert once.schema == twice.schema and once.collect() == twice.collect()
    assert once.columns == RAW_SCHEMA.fieldNames() and once.collect()[0].apparent_temperature is None
