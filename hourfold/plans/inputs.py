"""Inputs shared by the jobs: the legacy table in the current schema, accepted batches, raw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.functions import ntz_literal
from hourfold.operators.conform import accepted_readings, rejected_batches
from hourfold.operators.schema_evolution import add_missing_columns
from hourfold.operators.upsert import legacy_id_offset, merge_rows, parts_for, stored_rows, batch_rows
from hourfold.plans.warehouse import Warehouse
from hourfold.schemas import RAW_SCHEMA, RAW_COLUMNS
from hourfold.sources.tables import Tables


def stored_rejections(readings: DataFrame) -> DataFrame:
    """The refused batches, written down, which tells their number before they are taken out.

    As long as they are few, they are then sent to the readings instead of moving every reading.
    """
    return Warehouse(readings.sparkSession, label="rejected_batches").save(rejected_batches(readings), "rejected_batches")


class Inputs:
    """Lazily built inputs of one landing folder; each is planned once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)
        self._cache: dict = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def legacy_raw(self) -> DataFrame:
        return self._memo("legacy_raw", lambda: add_missing_columns(self.tables.legacy_readings, RAW_SCHEMA))

    @property
    def readings(self) -> DataFrame:
        return self._memo("readings", lambda: self.tables.readings)

    @property
    def rejected(self) -> DataFrame:
        return self._memo("rejected", lambda: stored_rejections(self.readings))

    @property
    def accepted(self) -> DataFrame:
        return self._memo("accepted", lambda: accepted_readings(self.readings, self.rejected))

    @property
    def id_offset(self) -> int:
        return self._memo("id_offset", lambda: legacy_id_offset(self.tables.legacy_readings))

    @property
    def parts(self) -> int | None:
        """The number of parts that jobs deal all readings into; files tell their rows without being read."""
        return self._memo("parts", lambda: parts_for(self.spark, self.tables.legacy_readings.count() + self.readings.count()))

    def raw(self, readings: DataFrame | None = None) -> DataFrame:
        """The raw table: the legacy rows, then every given accepted batch, merged by key."""
        rows = stored_rows(self.legacy_raw).unionByName(
            batch_rows(self.accepted if readings is None else readings, self.id_offset))
        return merge_rows(rows, self.parts).select(*RAW_COLUMNS)

    def raw_until(self, until) -> DataFrame:
        """The raw table as a load run finishing at ``until`` saw it."""
        return self.raw(self.accepted.where(F.col("ingested_at") <= ntz_literal(until)))
