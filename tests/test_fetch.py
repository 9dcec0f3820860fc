"""The fetcher's retry policy, with a stub transport standing in for the network."""

import datetime as dt

from hourfold.sources.fetch import RetryPolicy, TransportError, call_with_retries, fetch_payloads


class Scripted:
    """Made up for the test: answers each call with the next scripted status (None = transport error)."""

    def __init__(self, statuses, body='{"hourly": {}}'):
        self.statuses = list(statuses)
        self.body = body

    def get(self, url, params, timeout, context=None):
        status = self.statuses.pop(0)
        if status is None:
            raise TransportError("connection reset")
        return status, (self.body if status == 200 else "")


def _clock():
    return dt.datetime(2024, 1, 1)


def test_retries_until_success_and_counts_rate_limits():
    waits = []
    out = call_with_retries(Scripted([429, 500, 200]), {}, RetryPolicy(), waits.append, _clock)
    assert out["attempts"] == 3 and out["rate_limited"] == 1 and out["status_code"] == 200
    assert out["body"] == '{"hourly": {}}' and waits == [1.0, 2.0]


def test_gives_up_after_five_attempts():
    waits = []
    out = call_with_retries(Scripted([500] * 5), {}, RetryPolicy(), waits.append, _clock)
    assert out["attempts"] == 5 and out["status_code"] == 500 and out["body"] is None
    assert waits == [1.0, 2.0, 4.0, 8.0]


def test_transport_errors_and_client_errors_are_retried():
    out = call_with_retries(Scripted([None, 404, 200]), {}, RetryPolicy(), lambda s: None, _clock)
    assert out["attempts"] == 3 and out["status_code"] == 200
    assert [a["status_code"] for a in out["attempt_log"]] == [None, 404, 200]


def test_wait_is_clamped():
    policy = RetryPolicy(multiplier=50.0)
    assert [policy.wait_before(n) for n in range(2, 6)] == [50.0, 60.0, 60.0, 60.0]
    assert RetryPolicy().wait_before(2) == 1.0


def test_fetch_payloads_runs_on_executors(spark):
    plan = spark.createDataFrame(
        [(1, "London", 51.5, -0.1, "temperature_2m", 3, 1, "UTC")],
        "location_id long, city_name string, latitude double, longitude double, hourly string, past_days int, "
        "forecast_days int, timezone string",
    )
    out = fetch_payloads(plan, lambda: Scripted([429, 200]), sleep=lambda s: None, clock=_clock).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.status_code, row.attempts, row.rate_limited, row.past_days) == (200, 2, 1, 3)
