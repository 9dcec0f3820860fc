"""Corrections of the raw table: loads taken back out, and values that cannot be right."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.operators.quality import RANGES
from hourfold.operators.upsert import ORDER, SOURCE_BATCH
from hourfold.schemas import DAILY_MEASURES, DAY_KEY, KEY, RAW_COLUMNS

BOUNDS = {column: (low, high) for table, column, low, high in RANGES if table == "staging"}


def day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The city-days whose daily row differs between two states of the table, or exists in one only."""
    b, a = before.alias("b"), after.alias("a")
    both = b.join(a, [F.col(f"b.{k}") == F.col(f"a.{k}") for k in DAY_KEY], "full_outer")
    had, has = F.col("b.city_name").isNotNull(), F.col("a.city_name").isNotNull()
    same = reduce(Column.__and__, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in DAILY_MEASURES])
    return both.where(~(had & has & same)).select(
        *[F.coalesce(f"b.{k}", f"a.{k}").alias(k) for k in DAY_KEY],
        F.when(~has, "removed").when(~had, "restored").otherwise("changed").alias("change"),
        F.col("b.hourly_readings").alias("hourly_readings_before"), F.col("a.hourly_readings").alias("hourly_readings_after"),
        F.col("b.avg_temp_celsius").alias("avg_temp_before"), F.col("a.avg_temp_celsius").alias("avg_temp_after"))


def is_bad(measure: str, value: Column) -> Column:
    """Whether a value is NaN or outside the range declared for staging; false for NULL."""
    low, high = BOUNDS[measure]
    bad = F.isnan(value)
    bad = bad if low is None else bad | (value < low)
    bad = bad if high is None else bad | (value > high)
    return F.coalesce(bad, F.lit(False))


def has_bad_value() -> Column:
    """Whether any measure of a row is bad."""
    return reduce(Column.__or__, [is_bad(m, F.col(m)) for m in BOUNDS])


def out_of_range_values(rows: DataFrame) -> DataFrame:
    """The bad values of the raw table that ``rows`` merge into, each with the last valid one before it.

    rows: as ``merge_rows`` takes them. One aggregate per key finds both, as the last row of a key decides
    its values and all others come before it. Both mended_value and source_batch_id are NULL where no
    earlier row holds a valid value; source_batch_id is also NULL for rows of the legacy table.
    """
    last = F.max(F.struct(*ORDER, *BOUNDS)).alias("_last")
    valid = [F.max(F.when(F.col(m).isNotNull() & ~is_bad(m, F.col(m)), F.struct(*ORDER, F.col(m).alias("value")))).alias(f"_{m}") for m in BOUNDS]
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_last.{m}").alias("bad_value"), is_bad(m, F.col(f"_last.{m}")).alias("bad"), F.col(f"_{m}").alias("source"))
        for m in BOUNDS]))
    found = rows.groupBy(*KEY).agg(last, *valid).select(*KEY, each.alias("_v")).where("_v.bad")
    return found.select(
        *KEY, "_v.measure", "_v.bad_value", F.col("_v.source.value").alias("mended_value"),
        F.when(F.col("_v.source._src") == SOURCE_BATCH, F.col("_v.source._b")).alias("source_batch_id"))


def mended_rows(raw: DataFrame, bad_values: DataFrame) -> DataFrame:
    """The raw rows that hold bad values, with the mended values in their place."""
    per_key = bad_values.groupBy(*KEY).agg(*[F.max(F.when(F.col("measure") == m, F.struct("mended_value"))).alias(f"_{m}") for m in BOUNDS])
    mended = {m: F.when(F.col(f"_{m}").isNotNull(), F.col(f"_{m}.mended_value")).otherwise(F.col(m)) for m in BOUNDS}
    return raw.join(per_key, KEY).withColumns(mended).select(*RAW_COLUMNS)
