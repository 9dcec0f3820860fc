"""Column lists and Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

KEY = ["city_name", "observed_at"]
DAY_KEY = ["city_name", "observation_date"]

MEASURES = [
    "temperature_celsius",
    "apparent_temperature",
    "relative_humidity_pct",
    "precipitation_mm",
    "wind_speed_kmh",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("relative_humidity_pct", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# The legacy raw table predates the feels-like and humidity columns.
LEGACY_COLUMNS = [c for c in RAW_COLUMNS if c not in ("apparent_temperature", "relative_humidity_pct")]

STAGING_COLUMNS = ["observation_id"] + RAW_COLUMNS[1:]

DEC = T.DecimalType(18, 2)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("avg_temp_celsius", DEC),
        T.StructField("max_temp_celsius", DEC),
        T.StructField("min_temp_celsius", DEC),
        T.StructField("avg_apparent_temp_celsius", DEC),
        T.StructField("max_apparent_temp_celsius", DEC),
        T.StructField("min_apparent_temp_celsius", DEC),
        T.StructField("avg_relative_humidity_pct", DEC),
        T.StructField("total_precipitation_mm", DEC),
        T.StructField("avg_wind_speed_kmh", DEC),
        T.StructField("hourly_readings", T.LongType()),
    ]
)
DAILY_COLUMNS = DAILY_SCHEMA.fieldNames()
DAILY_MEASURES = DAILY_COLUMNS[2:]

CITY_STATS_COLUMNS = [
    "city_name",
    "days_tracked",
    "tracking_start_date",
    "tracking_end_date",
    "avg_temp_celsius",
    "all_time_max_temp_celsius",
    "all_time_min_temp_celsius",
    "temp_range_celsius",
    "avg_apparent_temp_celsius",
    "all_time_max_apparent_temp_celsius",
    "all_time_min_apparent_temp_celsius",
    "avg_relative_humidity_pct",
    "total_precipitation_mm",
    "avg_wind_speed_kmh",
]

RANK_COLUMNS = ["hottest_rank", "coldest_rank", "wettest_rank", "most_humid_rank", "windiest_rank"]

EXTREME_DAYS_COLUMNS = [
    "city_name",
    "observation_date",
    "max_temp_celsius",
    "min_temp_celsius",
    "max_apparent_temp_celsius",
    "min_apparent_temp_celsius",
    "avg_relative_humidity_pct",
    "total_precipitation_mm",
    "avg_wind_speed_kmh",
] + RANK_COLUMNS + ["is_notable_day"]

SNAPSHOT_META_COLUMNS = ["dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]
HISTORY_COLUMNS = CITY_STATS_COLUMNS + SNAPSHOT_META_COLUMNS

# Hourly variables requested from the forecast API, in request order; each maps to one measure.
HOURLY_VARIABLES = [
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in HOURLY_VARIABLES]
)
# Declared schema of a response body; the last field receives bodies that fail to parse.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("hourly", HOURLY_SCHEMA),
        T.StructField("_corrupt_body", T.StringType()),
    ]
)

# Declared schemas of the landed input tables.
INPUT_SCHEMAS = {
    "locations": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("past_days", T.IntegerType()),
            T.StructField("added_at", T.TimestampNTZType()),
            T.StructField("retired_at", T.TimestampNTZType()),
        ]
    ),
    "load_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("started_at", T.TimestampNTZType()),
            T.StructField("finished_at", T.TimestampNTZType()),
            T.StructField("kind", T.StringType()),
            T.StructField("full_refresh", T.BooleanType()),
            T.StructField("past_days", T.IntegerType()),
        ]
    ),
    "fetches": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("location_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("past_days", T.IntegerType()),
            T.StructField("forecast_days", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "fetch_attempts": T.StructType(
        [
            T.StructField("attempt_id", T.LongType()),
            T.StructField("fetch_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("attempt_no", T.IntegerType()),
            T.StructField("started_at", T.TimestampNTZType()),
            T.StructField("status_code", T.IntegerType()),
            T.StructField("elapsed_ms", T.IntegerType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "readings": T.StructType(
        [
            T.StructField("reading_id", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("observed_at", T.TimestampNTZType()),
            T.StructField("temperature_celsius", T.DoubleType()),
            T.StructField("apparent_temperature", T.DoubleType()),
            T.StructField("relative_humidity_pct", T.DoubleType()),
            T.StructField("precipitation_mm", T.DoubleType()),
            T.StructField("wind_speed_kmh", T.DoubleType()),
            T.StructField("ingested_at", T.TimestampNTZType()),
        ]
    ),
    "legacy_readings": T.StructType(
        [f for f in RAW_SCHEMA.fields if f.name in LEGACY_COLUMNS]
    ),
    "asof_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("as_of", T.TimestampNTZType()),
        ]
    ),
}
