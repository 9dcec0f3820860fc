"""Where jobs write their tables, so that a stop at any point leaves the old or the new tables readable.

A warehouse is one folder. Every write goes to a new folder of files, and a small version file then tells
which folders make up each table now, by partition. Creating that file is the switch; nothing is ever
overwritten, so a table can be replaced by a job that reads it, partitions can be dropped, and columns can
be added without touching older files, which show NULL there. Several writes inside ``transaction`` are
switched together.

A warehouse without a given root gets a new folder under the session's ``spark.checkpoint.dir``. With one,
tables persist between calls. One writer works at a time; a second one fails instead of losing changes.
Superseded files stay until the storage's own clean-up removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.session import freed_shuffles, new_workspace, shared_dir

PARTITION = "_partition"  # the folder column; the partition column itself stays in the files
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def lasting_root(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its tables of ``source`` between calls."""
    return f"{shared_dir(spark)}/hourfold/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "warehouse", parts: int | None = None):
        """parts: how many tasks write a partitioned table; by default, the session's shuffle partitions."""
        self.spark = spark
        self._parts = parts
        self.root = (root or new_workspace(spark, label)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._read_text = lambda stream: jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._open = False
        self._number, self._tables = self._latest()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _latest(self) -> tuple[int, dict]:
        """The last version's number and its tables: name -> {schema, parts}."""
        numbers = [int(n.removesuffix(".json")) for n in self._names(self.path("_versions")) if n.endswith(".json")]
        if not numbers:
            return 0, {}
        stream = self._fs.open(self._path(self.path(f"_versions/{max(numbers):012d}.json")))
        try:
            return max(numbers), json.loads(self._read_text(stream))
        finally:
            stream.close()

    def _switch(self) -> None:
        """Publish the tables as they are now. The file gets its name only when it is complete."""
        if self._open:
            return
        draft = self._path(self.path(f"_versions/.draft-{uuid.uuid4().hex}"))
        out = self._fs.create(draft)
        out.write(bytearray(json.dumps(self._tables).encode()))
        out.close()
        final = self._path(self.path(f"_versions/{self._number + 1:012d}.json"))
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.root}")
        self._number += 1

    @contextmanager
    def transaction(self):
        """Switch all tables written inside together at the end; an error leaves them as they were."""
        before, self._open = dict(self._tables), True
        try:
            yield self
        except BaseException:
            self._open, self._tables = False, before
            raise
        self._open = False
        self._switch()

    def exists(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, columns: list[str] | None = None, partitions: list | None = None) -> DataFrame:
        """The stored table, or only the partitions of the given values; files of other ones aren't listed."""
        table = self._tables[name]
        schema = T.StructType.fromJson(table["schema"])
        parts = table["parts"]
        if partitions is not None:
            parts = {key: parts[key] for key in map(self._key, partitions) if key in parts}
        paths = [self.path(f"{name}/{p}") for part in parts.values() for p in part]
        df = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return df.select(*columns) if columns else df

    @staticmethod
    def _key(value) -> str:
        return NO_VALUE if value is None else value.isoformat() if isinstance(value, dt.date) else str(value)

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None, cluster_by: list[str] | None) -> dict[str, list[str]]:
        """Write the rows to a new folder; its partitions, or the one part of a table without them.

        Rows are range-partitioned by the partition column, then by ``cluster_by``, so a table has
        about one file per date and a large date spreads over several tasks. The task count is given
        explicitly so that adaptive execution does not leave every folder to one task.
        """
        folder = f"data-{uuid.uuid4().hex[:12]}"
        if not partition_by:
            with freed_shuffles(self.spark):
                df.write.parquet(self.path(f"{name}/{folder}"))
            return {"": [folder]}
        (column,) = partition_by
        n = self._parts or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartitionByRange(n, column, *(cluster_by or []))
        with freed_shuffles(self.spark):
            spread.withColumn(PARTITION, F.col(column).cast("string")).write.partitionBy(PARTITION).parquet(self.path(f"{name}/{folder}"))
        prefix = f"{PARTITION}="
        return {n.removeprefix(prefix): [f"{folder}/{n}"] for n in self._names(self.path(f"{name}/{folder}")) if n.startswith(prefix)}

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             cluster_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        parts = self._write(df, name, partition_by, cluster_by)
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": parts}
        self._switch()
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str], touched: list | None = None,
                           cluster_by: list[str] | None = None) -> DataFrame:
        """Replace the partitions present in ``df`` and keep the others. Of the ``touched`` ones, those
        without rows in ``df`` are dropped. The table takes on the columns of ``df``."""
        old = self._tables[name]["parts"] if name in self._tables else {}
        dropped = set(map(self._key, touched or []))
        parts = {k: v for k, v in old.items() if k not in dropped} | self._write(df, name, partition_by, cluster_by)
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": parts}
        self._switch()
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to an unpartitioned table, which is created if absent."""
        old = self._tables[name]["parts"].get("", []) if name in self._tables else []
        new = self._write(df, name, None, None)[""]
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": {"": old + new}}
        self._switch()

    def follow_schema(self, name: str, schema: T.StructType) -> DataFrame:
        """Give the stored table the columns of ``schema``: added ones are NULL in older files, dropped
        ones disappear, and no file is rewritten. Repeating it changes nothing."""
        if self._tables[name]["schema"] != schema.jsonValue():
            self._tables[name] = {**self._tables[name], "schema": schema.jsonValue()}
            self._switch()
        return self.read(name)
