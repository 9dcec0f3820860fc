"""Reading the input tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourfold.session import freed_shuffles, new_workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame as read back from a new folder of the shared storage.

    Cuts the lineage: later jobs read the files, and a lost executor costs no recomputation. What the
    write shuffled is deleted when it ends, as nothing can read it again.
    """
    spark = frame.sparkSession
    path = f"{new_workspace(spark, label)}/table"
    with freed_shuffles(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """The frame, marked for broadcasting if it has at most `rows` (narrow) rows.

    For a side that is counted cheaply, such as a written table; a larger one is joined by a shuffle.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def small_batches(spark: SparkSession, rows: int = 1_000, size: int = 4 << 20) -> None:
    """Have the session pass at most `rows` rows, and little more than `size` bytes, at a time to Python.

    The usual 10,000 whole texts fill hundreds of MB in the JVM's and the worker's buffers together.
    """
    for setting, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        now = spark.conf.get(f"spark.sql.execution.arrow.{setting}").lower().removesuffix("b")
        if not now.isdigit() or not 0 < int(now) <= most:
            spark.conf.set(f"spark.sql.execution.arrow.{setting}", str(most))


def map_texts(frame: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, rows: int = 1_000) -> DataFrame:
    """Like mapInPandas, with at most `rows` rows at a time.

    For functions that hold several times the size of the texts they get.
    """
    small_batches(frame.sparkSession, rows)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, rows).to_pandas() for batch in batches for start in range(0, batch.num_rows, rows))
        for result in function(parts):
            yield pa.RecordBatch.from_pandas(result, schema=arrow, preserve_index=False)
    return frame.mapInArrow(mapped, schema)
