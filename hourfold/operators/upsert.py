"""Keyed upsert of hourly readings into the raw table.

The raw table holds one row per (city_name, observed_at). Rows are applied in a total order: the
legacy table first, then batches by (ingested_at, batch_id), and inside a batch by log line id.
For each key the last applied row sets the five measures and the load time, NULLs included, while
the surrogate id and the coordinates stay those of the row that first inserted the key.

Both rules are order statistics, so the upsert is a single ``groupBy`` over the key taking the
minimum and maximum of an (order, payload) struct. That aggregate is associative and commutative:
the same merge gives the same table whatever order or grouping the rows arrive in, which is what the
streaming upsert relies on. Rows are dealt by city and day first and merged where they land. Spark
merges structs by sorting, so merging before the shuffle would sort every input split whole, and spill
it where splits are large. Many rows are dealt into more parts, not into larger ones, so that a task sorts
its part in memory however large the tables are.

Surrogate ids need no global numbering. A key's id is derived from the row that first inserted it:
legacy keys keep their id, and a key first inserted by a reading batch gets ``id_offset`` plus that
row's log line id. Log line ids are unique per row, so ids are unique; the first inserting row of a
key never changes when later batches arrive, so ids are stable across loads and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.schemas import KEY, MEASURES, RAW_COLUMNS, RAW_SCHEMA
from hourfold.operators.schema_evolution import add_missing_columns

ORDER = ["_src", "_t", "_b", "_seq"]
SOURCE_STORED = 0   # rows already in the table, or the legacy table: applied first
SOURCE_BATCH = 1    # submitted batches

# Hours per response are bounded by the request window (past plus forecast days); 2**20 hours is
# over a century, so fetch_id * 2**20 + hour_index is unique for every landed response.
HOURS_PER_FETCH = 1 << 20

TASK_ROWS = 1_000_000  # readings that one task sorts, which takes about 300 MB


def legacy_id_offset(legacy: DataFrame) -> Column:
    """Ids of keys first inserted by reading batches start above every legacy id.

    A scalar subquery: Catalyst evaluates it once, inside the plan that uses it.
    """
    return F.coalesce(legacy.agg(F.max("id")).scalar(), F.lit(0).cast("long"))


def stored_rows(raw: DataFrame) -> DataFrame:
    """Rows already in the raw table (or the legacy table), ready to merge with new batches."""
    raw = add_missing_columns(raw, RAW_SCHEMA)
    return raw.select(
        F.lit(SOURCE_STORED).alias("_src"),
        F.col("ingested_at").alias("_t"),
        F.lit(0).cast("long").alias("_b"),
        F.col("id").alias("_seq"),
        F.col("id").alias("_id"),
        *RAW_COLUMNS[1:],
    )


def batch_rows(readings: DataFrame, id_offset: Column) -> DataFrame:
    """Reading rows in apply order: by load time, then batch, then log line id."""
    return readings.select(
        F.lit(SOURCE_BATCH).alias("_src"),
        F.col("ingested_at").alias("_t"),
        F.col("batch_id").alias("_b"),
        F.col("reading_id").alias("_seq"),
        (id_offset + F.col("reading_id")).alias("_id"),
        *RAW_COLUMNS[1:],
    )


def fetch_rows(observations: DataFrame) -> DataFrame:
    """Observation records of landed responses in apply order: by request time, then fetch,
    stamped with the request time as load time."""
    return observations.select(
        F.lit(SOURCE_BATCH).alias("_src"),
        F.col("requested_at").alias("_t"),
        F.col("fetch_id").alias("_b"),
        F.col("hour_index").cast("long").alias("_seq"),
        (F.col("fetch_id") * F.lit(HOURS_PER_FETCH) + F.col("hour_index")).alias("_id"),
        "city_name", "latitude", "longitude", "observed_at", *MEASURES,
        F.col("requested_at").alias("ingested_at"),
    )


def parts_for(spark: SparkSession, rows: int) -> int | None:
    """The number of parts to deal so many readings into; None if the session's usual number will do."""
    parts = -(-rows // TASK_ROWS)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_rows(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """The rows dealt by city and day (``_date``), where all rows of a key are in one place."""
    by = ["city_name", "_date"]
    dated = rows.withColumn("_date", F.to_date("observed_at"))
    return dated.repartition(parts, *by) if parts else dated.repartition(*by)


def merge_rows(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per key from rows carrying the apply-order columns: last row's measures and load
    time, first row's id and coordinates."""
    return merge_dealt(dealt_rows(rows, parts))


def merge_dealt(dealt: DataFrame) -> DataFrame:
    """``merge_rows`` for rows that ``dealt_rows`` has dealt; they stay where they are."""
    merged = dealt.groupBy("_date", *KEY).agg(
        F.max(F.struct(*ORDER, *MEASURES)).alias("_last"),
        F.min(F.struct(*ORDER, "_id", "latitude", "longitude")).alias("_first"),
    )
    return merged.select(
        F.col("_first._id").alias("id"),
        "city_name",
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
        "observed_at",
        *[F.col(f"_last.{m}").alias(m) for m in MEASURES],
        F.col("_last._t").alias("ingested_at"),
    )


def upsert(raw: DataFrame | None, readings: DataFrame, id_offset: Column) -> DataFrame:
    """The raw table after applying accepted reading batches on top of ``raw``."""
    parts = [batch_rows(readings, id_offset)]
    if raw is not None:
        parts.insert(0, stored_rows(raw))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return merge_rows(rows)


def key_first_batches(legacy: DataFrame, readings: DataFrame) -> DataFrame:
    """For each key, the batch that first inserted it (NULL for keys the legacy table holds)."""
    legacy_keys = legacy.select(*KEY, F.lit(SOURCE_STORED).alias("_src"), F.lit(None).cast("long").alias("_b"),
                                F.lit(None).cast("timestamp_ntz").alias("_t"))
    batch_keys = readings.select(*KEY, F.lit(SOURCE_BATCH).alias("_src"), F.col("batch_id").alias("_b"),
                                 F.col("ingested_at").alias("_t"))
    first = legacy_keys.unionByName(batch_keys).groupBy(*KEY).agg(F.min(F.struct("_src", "_t", "_b")).alias("_f"))
    return first.select(*KEY, F.when(F.col("_f._src") == SOURCE_BATCH, F.col("_f._b")).alias("first_batch_id"))


def load_counts(legacy: DataFrame, readings: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per submitted batch: rows submitted, whether it was accepted, and keys new or updated."""
    submitted = readings.groupBy("batch_id").agg(
        F.min("city_name").alias("city_name"),
        F.min("ingested_at").alias("ingested_at"),
        F.count_distinct("reading_id").alias("rows_submitted"),
    )
    accepted = readings.join(rejected.select("batch_id"), "batch_id", "left_anti")
    keys_per_batch = accepted.groupBy("batch_id").agg(F.count_distinct(*KEY).alias("_keys"))
    new_per_batch = (
        key_first_batches(legacy, accepted)
        .where(F.col("first_batch_id").isNotNull())
        .groupBy(F.col("first_batch_id").alias("batch_id"))
        .agg(F.count("*").alias("_new"))
    )
    flagged = submitted.join(rejected.select("batch_id", F.lit(True).alias("_rejected")), "batch_id", "left")
    out = flagged.join(keys_per_batch, "batch_id", "left").join(new_per_batch, "batch_id", "left")
    accepted_flag = F.col("_rejected").isNull()
    new_keys = F.when(accepted_flag, F.coalesce(F.col("_new"), F.lit(0))).otherwise(0)
    updated = F.when(accepted_flag, F.coalesce(F.col("_keys"), F.lit(0)) - F.coalesce(F.col("_new"), F.lit(0))).otherwise(0)
    return out.select(
        "batch_id", "city_name", "ingested_at",
        F.col("rows_submitted").cast("long"),
        accepted_flag.alias("accepted"),
        new_keys.cast("long").alias("new_keys"),
        updated.cast("long").alias("updated_keys"),
    )
