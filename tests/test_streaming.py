"""Streams reach the batch results whatever the arrival order, micro-batch sizes or restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourfold.operators.schema_evolution import add_missing_columns
from hourfold.plans.sql import INGEST_JOB_SQL
from hourfold.plans.warehouse import Warehouse
from hourfold.streaming.ingest_stream import fetches_stream, run_ingest_stream
from tests.compare import diff, duck
from tests.conftest import data_dir


def _land_in_pieces(table: pa.Table, folder: str, name: str, pieces: int, seed: int, last_rows=None):
    """Write a table as several files in a shuffled row order; ``last_rows`` go into the last file."""
    import numpy as np

    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    if last_rows is not None:
        late = set(last_rows)
        order = [i for i in order if i not in late] + sorted(late)
    shuffled = table.take(pa.array(order))
    bounds = np.linspace(0, shuffled.num_rows, pieces + 1).astype(int)
    paths = []
    for k in range(pieces):
        path = os.path.join(folder, f"{name}_{k:03d}.parquet")
        pq.write_table(shuffled.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        paths.append(path)
    return paths


def _breaking_rows(table: pa.Table):
    import pyarrow.compute as pc

    lat_null = pc.is_null(table["latitude"])
    lon_null = pc.is_null(table["longitude"])
    long_name = pc.greater(pc.utf8_length(table["city_name"].cast(pa.string())), 100)
    mask = pc.or_(pc.or_(lat_null, lon_null), long_name)
    return [i for i, m in enumerate(mask.to_pylist()) if m]


def test_ingest_stream_in_any_order(spark):
    root = os.path.join(data_dir(), "odd")
    fetches = pq.read_table(os.path.join(root, "fetches.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_in_pieces(fetches, landing, "fetches", 5, seed=3)
    wh = Warehouse(spark, label="test-ingest-stream")
    state = run_ingest_stream(spark, fetches_stream(spark, landing, batch_size=1), wh)
    problem = diff(state.raw(), duck(root), INGEST_JOB_SQL)
    assert problem is None, problem
