"""Checking submitted reading batches against the raw table's constraints.

The raw table declares city_name VARCHAR(100) and NOT NULL coordinates and event time. A batch is
one city's load and is applied or refused as a whole: one breaking row rejects all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.schemas import RAW_SCHEMA
from hourfold.sources.locations import MAX_NAME_CHARS

# Reasons, in the order they are reported when several apply to one batch.
REASONS = ["name_too_long", "null_coordinate", "null_observed_at"]


def _flags() -> dict[str, "F.Column"]:
    return {
        "name_too_long": F.char_length("city_name") > MAX_NAME_CHARS,
        "null_coordinate": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "null_observed_at": F.col("observed_at").isNull(),
    }


def enforce_raw_types(readings: DataFrame) -> DataFrame:
    """Cast the raw columns of a submitted batch to the raw table's declared types."""
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields if f.name in readings.columns}
    return readings.withColumns(casts)


def rejected_batches(readings: DataFrame) -> DataFrame:
    """One row per batch holding at least one row that breaks the raw constraints.

    Only breaking rows are shuffled (they are rare); repeated log lines count once.
    """
    flags = _flags()
    breaking = readings.where(flags["name_too_long"] | flags["null_coordinate"] | flags["null_observed_at"])
    per_batch = breaking.groupBy("batch_id").agg(
        F.min("city_name").alias("city_name"),
        F.count_distinct("reading_id").alias("bad_rows"),
        *[F.max(flag.cast("int")).alias(f"_{name}") for name, flag in flags.items()],
    )
    reason = F.when(F.col("_name_too_long") == 1, F.lit(REASONS[0]))
    for name in REASONS[1:]:
        reason = reason.when(F.col(f"_{name}") == 1, F.lit(name))
    return per_batch.select("batch_id", "city_name", F.col("bad_rows").cast("long"), reason.alias("reason"))


def accepted_readings(readings: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """The rows of batches that pass the constraints, typed as the raw table declares."""
    rejected = rejected if rejected is not None else rejected_batches(readings)
    kept = readings.join(rejected.select("batch_id"), "batch_id", "left_anti")
    return enforce_raw_types(kept)
