"""The declared data checks on staging, daily and the two marts.

A check counts violating rows and passes when there are none. Failing checks are reported, never
raised. Each table is scanned once: all of its null and range counts are one aggregate, which is
then unpivoted into one row per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns declared not null, per table (24 checks).
NOT_NULL = {
    "staging": ["observation_id", "city_name", "observed_at", "temperature_celsius", "apparent_temperature",
                "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh"],
    "daily": ["city_name", "observation_date", "avg_temp_celsius", "avg_apparent_temp_celsius",
              "avg_relative_humidity_pct", "total_precipitation_mm", "hourly_readings"],
    "city_stats": ["city_name", "days_tracked", "temp_range_celsius", "avg_apparent_temp_celsius",
                   "avg_relative_humidity_pct", "total_precipitation_mm"],
    "extreme_days": ["city_name", "observation_date", "is_notable_day"],
}

# Columns declared unique (2 checks).
UNIQUE = [("staging", "observation_id"), ("city_stats", "city_name")]

# Inclusive accepted ranges as (table, column, min, max); None is a missing bound (10 checks).
RANGES = [
    ("staging", "relative_humidity_pct", 0, 100),
    ("staging", "precipitation_mm", 0, None),
    ("staging", "wind_speed_kmh", 0, None),
    ("daily", "avg_relative_humidity_pct", 0, 100),
    ("daily", "total_precipitation_mm", 0, None),
    ("daily", "hourly_readings", 1, 24),
    ("city_stats", "days_tracked", 1, None),
    ("city_stats", "temp_range_celsius", 0, None),
    ("city_stats", "avg_relative_humidity_pct", 0, 100),
    ("city_stats", "total_precipitation_mm", 0, None),
]


def _out_of_range(col: str, lo, hi) -> "F.Column":
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return c.isNotNull() & bad


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_checks(table: str) -> dict[str, "F.Column"]:
    """The null and range checks of a table: ``check|column`` -> whether a row breaks it."""
    nulls = {f"not_null|{c}": F.col(c).isNull() for c in NOT_NULL.get(table, [])}
    return nulls | {f"accepted_range|{c}": _out_of_range(c, lo, hi) for t, c, lo, hi in RANGES if t == table}


def _table_counts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One aggregate per table holding every null and range count, unpivoted to rows."""
    out = {}
    for table, df in tables.items():
        aggs = [F.count_if(broken).alias(name) for name, broken in row_checks(table).items()]
        if not aggs:
            continue
        wide = df.agg(*aggs)
        out[table] = wide.unpivot([], [a for a in wide.columns], "check", "failures").select(
            F.lit(table).alias("table_name"),
            F.split("check", r"\|").getItem(1).alias("column_name"),
            F.split("check", r"\|").getItem(0).alias("check_name"),
            F.col("failures").cast("long"),
        )
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    counts = _table_counts(tables)
    return _union([c.where(F.col("check_name") == "not_null") for c in counts.values()]).select(
        "table_name", "column_name", "failures")


def check_range(tables: dict[str, DataFrame]) -> DataFrame:
    counts = _union(list(_table_counts(tables).values())).where(F.col("check_name") == "accepted_range")
    spark = next(iter(tables.values())).sparkSession
    bounds = spark.createDataFrame(
        [(t, c, None if lo is None else float(lo), None if hi is None else float(hi)) for t, c, lo, hi in RANGES],
        "table_name string, column_name string, min_value double, max_value double",
    )
    return counts.join(F.broadcast(bounds), ["table_name", "column_name"]).select(
        "table_name", "column_name", "min_value", "max_value", "failures")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values seen on more than one row; a value seen three times is one failure."""
    frames = []
    for table, col in UNIQUE:
        repeated = (
            tables[table].where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
        )
        frames.append(repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "failures"))
    return _union(frames)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 36 checks: 24 not-null, 2 unique and 10 accepted-range, with failures and verdict."""
    counts = _union(list(_table_counts(tables).values()))
    unique = check_unique(tables).withColumn("check_name", F.lit("unique"))
    report = counts.unionByName(unique.select("table_name", "column_name", "check_name", "failures"))
    return report.withColumn("passed", F.col("failures") == 0)
