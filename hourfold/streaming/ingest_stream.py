"""Ingesting landed API responses as a stream into the raw table.

A fetch either loads or fails as a whole inside its own row, so nothing is ever retracted: the
raw state keeps, per key, the first and last applied rows as (order, payload) structs, and a
micro-batch merges its rows into the touched date partitions with a min and a max.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.operators.observations import isolate_failures, observation_records
from hourfold.operators.upsert import ORDER, fetch_rows
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import INPUT_SCHEMAS, KEY, MEASURES, RAW_COLUMNS, RAW_SCHEMA
from hourfold.sources.payloads import parse_payload
from hourfold.streaming.state import BATCH_SIZE, PART, read_partitions, touched_dates

STATE_COLUMNS = [*KEY, "_l", "_f", PART]


def state_of(rows: DataFrame) -> DataFrame:
    """Per key: the last row's measures and the first row's id and coordinates, with orders."""
    return rows.groupBy(*KEY).agg(
        F.max(F.struct(*ORDER, *MEASURES, "ingested_at")).alias("_l"),
        F.min(F.struct(*ORDER, "_id", "latitude", "longitude")).alias("_f"),
    ).withColumn(PART, F.to_date("observed_at")).select(*STATE_COLUMNS)


def merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*KEY, PART).agg(F.max("_l").alias("_l"), F.min("_f").alias("_f")).select(*STATE_COLUMNS)


def raw_of(states: DataFrame) -> DataFrame:
    return states.select(
        F.col("_f._id").alias("id"), "city_name", F.col("_f.latitude").alias("latitude"),
        F.col("_f.longitude").alias("longitude"), "observed_at", *[F.col(f"_l.{m}").alias(m) for m in MEASURES],
        F.col("_l.ingested_at").alias("ingested_at"), PART,
    )


class IngestStream:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        if not wh.exists("raw"):
            wh.save(wh.spark.createDataFrame([], RAW_SCHEMA), "raw")

    def apply(self, fetches: DataFrame, epoch: int) -> None:
        """Load one micro-batch; its tables are switched together."""
        with self.wh.transaction():
            self._apply(fetches)

    def _apply(self, fetches: DataFrame) -> None:
        parsed = parse_payload(fetches).persist()
        failed = isolate_failures(parsed)
        self.wh.append(failed, "quarantine_fetches")
        fresh = state_of(fetch_rows(observation_records(parsed, carry=["requested_at"]))).persist()
        dates = touched_dates(fresh)
        if dates:
            stored = read_partitions(self.wh, "raw_state", dates, STATE_COLUMNS)
            merged = merge_states(fresh if stored is None else stored.unionByName(fresh))
            self.wh.replace_partitions(merged, "raw_state", [PART])
            self.wh.replace_partitions(raw_of(self.wh.read("raw_state", partitions=dates)), "raw", [PART])
        fresh.unpersist()
        parsed.unpersist()

    def raw(self) -> DataFrame:
        return self.wh.read("raw").select(*RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.wh.read("quarantine_fetches").dropDuplicates(["fetch_id"])


def fetches_stream(spark: SparkSession, root: str, name: str = "fetches", batch_size: int = BATCH_SIZE) -> DataFrame:
    return (spark.readStream.schema(INPUT_SCHEMAS["fetches"]).option("pathGlobFilter", f"{name}*.parquet")
            .option("maxBytesPerTrigger", batch_size).parquet(root))


def run_ingest_stream(spark: SparkSession, source: DataFrame, wh: Warehouse) -> IngestStream:
    state = IngestStream(wh)
    query = (source.writeStream.foreachBatch(state.apply).option("checkpointLocation", wh.path("_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state
