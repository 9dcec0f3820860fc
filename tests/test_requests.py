"""Requests answered from a log of attempts, and bodies that are not exactly one JSON object. All rows are made up."""

import datetime as dt

from hourfold.schemas import INPUT_SCHEMAS
from hourfold.sources.locations import request_plan
from hourfold.sources.payloads import parse_payload
from hourfold.sources.requests import attempt_log, landed_responses

T0 = dt.datetime(2024, 1, 1, 6)


def _fetches(spark, bodies):
    return spark.createDataFrame([(i, 1, 1, "old name", 0.0, 0.0, T0, 7, 1, body) for i, body in enumerate(bodies)], INPUT_SCHEMAS["fetches"])


def test_attempts_until_an_answer(spark):
    scripts = [[200], [429, None, 200, 200], [500] * 5 + [200], [200, 200], [404], []]
    bodies = ["{}", "{}", "{}", "{} cut", "{}", "{}"]
    lines = [(10 * i + n, i, "old name", n + 1, T0, status, 5, None) for i, script in enumerate(scripts) for n, status in enumerate(script)]
    attempts = spark.createDataFrame(lines + lines[:3], INPUT_SCHEMAS["fetch_attempts"])
    locations = spark.createDataFrame([(1, "Quillport", 4.0, 5.0, None, T0, None), (2, "x" * 101, 4.0, 5.0, None, T0, None)], INPUT_SCHEMAS["locations"])
    landed = landed_responses(request_plan(locations), _fetches(spark, bodies), attempts)
    found = {r.fetch_id: (r.attempts, r.rate_limited, r.status_code, r.body) for r in landed.collect()}
    assert found == {0: (1, 0, 200, "{}"), 1: (3, 1, 200, "{}"), 2: (5, 0, 500, None), 3: (2, 0, 200, None), 4: (1, 0, 404, None), 5: (0, 0, None, None)}
    assert {r.city_name for r in landed.collect()} == {"Quillport"}
    assert attempt_log(landed).count() == 12


def test_only_one_whole_json_object_is_parsed(spark):
    good = ['{"hourly": {"time": []}}', ' \n{"hourly": {"time": []}, "x": [1, {"y": "}"}]}\t']
    broken = ["", "[]", "1", "null", "{} x", "{}{}", "{}, {}", "{}]", "{}}", '{}, "x": {}', "{'hourly': {}}", '{"hourly": {', "{}]}", '"{}"']
    status = {r.fetch_id: r.status for r in parse_payload(_fetches(spark, good + broken + [None, "{}", '{"hourly": null}'])).collect()}
    assert [status[i] for i in range(len(status))] == ["parsed"] * 2 + ["corrupt"] * len(broken) + ["no_body", "no_hourly", "no_hourly"]
