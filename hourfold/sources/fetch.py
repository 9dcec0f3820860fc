"""Calling the forecast API from executors, with timeouts, retries and exponential backoff.

Requests are HTTP I/O, so this is the one place where Python runs per row: ``mapInPandas`` hands
each task a partition of the request plan, the task opens one transport (one connection pool)
and issues its requests in turn. Parallelism, and with it the load on the API, is capped by the
number of partitions. Task retries and lazy re-evaluation would repeat requests, so callers land
the result (write it) before using it twice.

Retry policy: any transport error or non-200 response is retried, up to five attempts; before
attempt n the task waits 2**(n-2) seconds, clamped to 1..60. Each response body lands as text,
with its attempt log.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pyspark import cloudpickle

# Tasks run this module's code in Python workers. Shipping it by value keeps the task closure
# self-contained, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
REQUEST_COLUMNS = ["latitude", "longitude", "hourly", "past_days", "forecast_days", "timezone"]

FETCH_SCHEMA = (
    "location_id long, city_name string, latitude double, longitude double, past_days int, forecast_days int, "
    "requested_at timestamp_ntz, status_code int, body string, attempts int, rate_limited int, error string, "
    "attempt_log array<struct<attempt_no:int, started_at:timestamp_ntz, status_code:int, elapsed_ms:int, "
    "error:string, waited_seconds:double>>"
)


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 5
    timeout_seconds: float = 30.0
    wait_min_seconds: float = 1.0
    wait_max_seconds: float = 60.0
    multiplier: float = 1.0

    def wait_before(self, attempt_no: int) -> float:
        """Seconds to wait before attempt ``attempt_no`` (2 and later)."""
        raw = self.multiplier * 2 ** (attempt_no - 2)
        return min(self.wait_max_seconds, max(self.wait_min_seconds, raw))


class TransportError(Exception):
    """The request did not produce an HTTP response (connection, DNS, timeout)."""


class HttpTransport:
    """Plain HTTP GET with the standard library; one instance per task."""

    def get(self, url: str, params: dict, timeout: float, context: dict | None = None) -> tuple[int, str]:
        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, http.client.HTTPException, OSError) as err:
            raise TransportError(str(err)) from err


def call_with_retries(transport, params: dict, policy: RetryPolicy, sleep: Callable[[float], None],
                      clock: Callable[[], dt.datetime], context: dict | None = None) -> dict:
    log = []
    rate_limited = 0
    status, body, error = None, None, None
    for n in range(1, policy.max_attempts + 1):
        waited = 0.0
        if n > 1:
            waited = policy.wait_before(n)
            sleep(waited)
        started = clock()
        t0 = time.monotonic()
        try:
            status, text = transport.get(FORECAST_URL, params, policy.timeout_seconds, context)
            elapsed = int((time.monotonic() - t0) * 1000)
            error = None if status == 200 else f"HTTP {status}"
        except TransportError as err:
            status, text, elapsed, error = None, None, None, str(err)
        if status == 429:
            rate_limited += 1
        log.append({"attempt_no": n, "started_at": started, "status_code": status, "elapsed_ms": elapsed,
                    "error": error, "waited_seconds": waited})
        if status == 200:
            body = text
            break
    return {"status_code": status, "body": body, "attempts": len(log), "rate_limited": rate_limited,
            "error": error, "attempt_log": log}


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_payloads(requests: DataFrame, transport_factory: Callable[[], object] = HttpTransport,
                   policy: RetryPolicy = RetryPolicy(), sleep: Callable[[float], None] = time.sleep,
                   clock: Callable[[], dt.datetime] = _utc_now, concurrency: int | None = None,
                   context_columns: list[str] | None = None) -> DataFrame:
    """One landed response per planned request (the columns of ``FETCH_SCHEMA``).

    ``context_columns`` of the request rows are handed to the transport with each request and
    copied to the output, e.g. an id to join the responses back on.
    """
    extra = context_columns or []
    if concurrency:
        requests = requests.repartition(concurrency)
    schema = T.StructType(T._parse_datatype_string(FETCH_SCHEMA).fields + [requests.schema[c] for c in extra])
    names = schema.fieldNames()

    def run(batches):
        transport = transport_factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                params = {k: rec[k] for k in REQUEST_COLUMNS}
                params["latitude"], params["longitude"] = float(params["latitude"]), float(params["longitude"])
                params["past_days"], params["forecast_days"] = int(params["past_days"]), int(params["forecast_days"])
                context = {k: rec[k] for k in extra}
                requested_at = clock()
                result = call_with_retries(transport, params, policy, sleep, clock, context)
                out.append({
                    "location_id": rec["location_id"], "city_name": rec["city_name"],
                    "latitude": params["latitude"], "longitude": params["longitude"],
                    "past_days": params["past_days"], "forecast_days": params["forecast_days"],
                    "requested_at": requested_at, **result, **context,
                })
            yield pd.DataFrame(out, columns=names)

    return requests.select("location_id", "city_name", *REQUEST_COLUMNS, *extra).mapInPandas(run, schema)
