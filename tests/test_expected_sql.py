"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from hourfold.plans import corrections, ingest, load, marts
from hourfold.plans.sql import EXPECTED_SQL
from tests.compare import diff, duck
from tests.conftest import data_dir

QUERIES = {
    **{n: getattr(load, n) for n in ["conform_raw", "add_missing_columns", "raw_table", "surrogate_ids", "load_counts",
                                      "batch_key_conflicts", "duplicate_deliveries", "replay_batches_twice",
                                      "freshness_by_city", "name_collisions", "forecast_revisions", "coverage_gaps",
                                      "sync_columns", "schema_change_refresh", "raw_changes", "monthly_report"]},
    **{n: getattr(marts, n) for n in ["staging_table", "daily_rollup", "city_stats", "refresh_job", "tracking_span",
                                       "day_ranks", "extreme_days", "check_not_null", "check_unique", "check_range",
                                       "quality_report", "end_to_end_refresh"]},
    **{n: getattr(ingest, n) for n in ["tracked_locations", "request_plan", "fetch_outcomes", "backoff_audit",
                                        "parse_payload", "unzip_hourly", "truncated_payloads", "isolate_failures",
                                        "observation_records", "ingest_metrics", "ingest_metrics_by_run",
                                        "ingest_job", "fetch_and_load"]},
    "mend_out_of_range": corrections.mend_out_of_range,
}
DATASETS = ["sf0.001", "odd"]


def test_every_expected_result_has_a_query():
    assert set(EXPECTED_SQL) == set(QUERIES)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_expected_sql(spark, dataset, name):
    root = os.path.join(data_dir(), dataset)
    problem = diff(QUERIES[name](spark, root), duck(root), EXPECTED_SQL[name])
    assert problem is None, problem
