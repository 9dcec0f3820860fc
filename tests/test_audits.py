"""Audit operators on small rows made up for these tests, and the queries on stored tables."""

import datetime as dt
import os
from hourfold.operators.pressure import rate_limit_pressure
from hourfold.operators.spells import missing_days, weather_spells
from hourfold.operators.stray_loads import retired_location_loads
from hourfold.plans import incremental, load


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute, second)


def rows(frame) -> list[tuple]:
    return sorted(tuple(row) for row in frame.collect())


def test_missing_days_and_spells(spark):
    daily = spark.createDataFrame(
        [("a", day(1), 0.0, -1.0), ("a", day(2), 0.0, 1.0), ("a", day(5), 2.0, 1.0), ("b", day(7), None, None)],
        "city_name string, observation_date date, total_precipitation_mm double, min_temp_celsius double")
    assert rows(missing_days(daily)) == [("a", day(3), day(4), 2, False), ("a", day(6), day(7), 2, True)]
    assert rows(weather_spells(daily)) == [
        ("a", "dry", day(1), day(2), 2, 1), ("a", "frost", day(1), day(1), 1, 1), ("a", "wet", day(5), day(5), 1, 1)]


def test_attempts_in_flight(spark):
    fetches = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "fetch_id long, run_id long")
    attempts = spark.createDataFrame([
        (1, 1, at(5, 59, 50), None, None),  # no duration: lasts 30 seconds, into the next hour
        (2, 2, at(6, 0, 20), 429, 1000), (2, 2, at(6, 0, 20), 429, 1000),  # the same line twice
        (3, 3, at(6, 0, 21), 200, 10), (4, 9, at(6), 200, 10),
    ], "attempt_id long, fetch_id long, started_at timestamp_ntz, status_code int, elapsed_ms int")
    assert rows(rate_limit_pressure(fetches, attempts)) == [(7, 5, 1, 0, 0.0, 1), (7, 6, 2, 1, 0.5, 2)]


def test_loads_after_retirement(spark):
    locations = spark.createDataFrame(
        [(1, "a", 1.0, 2.0, at(6)), (2, "b", 1.0, 2.0, at(6)), (3, "b", 1.0, 2.0, None)],
        "location_id long, city_name string, latitude double, longitude double, retired_at timestamp_ntz")
    fetches = spark.createDataFrame([(1, at(6)), (1, at(7)), (3, at(9))], "location_id long, requested_at timestamp_ntz")
    readings = spark.createDataFrame(
        [(1, "a", 1.0, 2.0, at(8)), (1, "a", 1.0, 2.0, at(8)), (2, "a", None, 2.0, at(7)), (3, "b", 1.0, 2.0, at(8))],
        "reading_id long, city_name string, latitude double, longitude double, ingested_at timestamp_ntz")
    assert rows(retired_location_loads(locations, fetches, readings)) == [(1, "a", at(6), 1, 2, at(8))]


def test_queries_agree_with_each_other(spark, tables_root):
    root = tables_root("sf0.001")
    churn = incremental.snapshot_churn(spark, root).agg({"versions_opened": "sum"}).first()[0]
    assert churn == incremental.snapshot_history(spark, root).count()
    effect = incremental.late_batch_effect(spark, root).collect()
    assert len(effect) == spark.read.parquet(os.path.join(root, "load_runs.parquet")).count()
    assert all(row.late_hours >= row.late_cities and row.late_batches >= row.wholly_late_batches for row in effect)
    assert all(row.hours >= row.missing_hours + row.outdated_hours for row in load.unloaded_fetches(spark, root).collect())
