"""Decoding landed API responses into hourly arrays, and arrays into hourly rows.

A response body is JSON with an ``hourly`` object of six parallel arrays. Bodies are decoded once
with a declared schema in the JVM (``from_json``); the arrays are then zipped and exploded without
leaving the JVM either. Everything here is a narrow, per-row transformation: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourfold.functions import is_iso_minute
from hourfold.functions.once import evaluate_once
from hourfold.schemas import HOURLY_VARIABLES, PAYLOAD_SCHEMA

ARRAYS = ["times"] + HOURLY_VARIABLES


def is_json_object(body: Column) -> Column:
    """Whether the text is exactly one valid JSON object; false for NULL.

    Spark's JSON readers stop behind the first value and ignore what follows. Followed by a bracket and, as
    a value, by a brace, the text is only valid to the end if it holds nothing but one object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    wrapped = F.concat(F.lit('{"body":'), body, F.lit("}"))
    closed = F.from_json(wrapped, "body string", {"allowSingleQuotes": "false"})["body"].isNotNull()
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & alone & closed, F.lit(False))


def parse_payload(fetches: DataFrame, body: str = "body") -> DataFrame:
    """One row per response: status and the six hourly arrays.

    status is 'no_body' (request failed), 'corrupt' (not one valid JSON object), 'no_hourly'
    (missing or null ``hourly``) or 'parsed'. Only parsed rows carry arrays; an absent array is
    NULL, null elements are kept and whole-number humidity arrives as a double.
    """
    payload = F.from_json(F.col(body), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE",
                                                       "columnNameOfCorruptRecord": "_corrupt_body"})
    df = evaluate_once(fetches, "_decoded", F.struct(payload.alias("payload"), is_json_object(F.col(body)).alias("valid")))
    df = df.withColumn("_payload", F.col("_decoded.payload"))
    status = (
        F.when(F.col(body).isNull(), F.lit("no_body"))
        .when(~F.col("_decoded.valid") | F.col("_payload").isNull(), F.lit("corrupt"))
        .when(F.col("_payload.hourly").isNull(), F.lit("no_hourly"))
        .otherwise(F.lit("parsed"))
    )
    df = df.withColumn("status", status)
    arrays = [
        F.when(F.col("status") == "parsed", F.col("_payload.hourly.time")).alias("times")
    ] + [
        F.when(F.col("status") == "parsed", F.col(f"_payload.hourly.{v}")).alias(v)
        for v in HOURLY_VARIABLES
    ]
    keep = [c for c in fetches.columns if c != body]
    return df.select(*keep, "status", *arrays)


def array_lengths(df: DataFrame) -> list[Column]:
    """Length of each hourly array, an absent array counting as 0."""
    return [F.coalesce(F.size(c), F.lit(0)) for c in ARRAYS]


def usable_hours(df: DataFrame) -> Column:
    """Length of the shortest array: zipping stops there, so one absent array yields no rows."""
    return F.least(*array_lengths(df))


def zipped_hours(df: DataFrame) -> Column:
    """The first ``usable_hours`` positions of the six arrays as an array of structs."""
    n = usable_hours(df)
    zipped = F.arrays_zip(*[F.col(c) for c in ARRAYS])
    return F.slice(zipped, 1, n)


def bad_timestamp_count(df: DataFrame) -> Column:
    """Hours with a temperature whose time text is not a valid 'YYYY-MM-DDTHH:MM' value.

    Counted inside the row with a higher-order function, so finding failed fetches needs no
    explode and no shuffle.
    """
    return F.aggregate(
        zipped_hours(df),
        F.lit(0).cast("long"),
        lambda acc, h: acc
        + F.when(h["temperature_2m"].isNotNull() & ~F.coalesce(is_iso_minute(h["times"]), F.lit(False)), 1)
        .otherwise(0)
        .cast("long"),
    )


def unzip_hourly(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per array position of each parsed response, values unparsed and undefaulted.

    ``carry`` names the columns of the response row to copy onto each hour (by default the
    requested city and coordinates, not the body's).
    """
    carry = carry if carry is not None else ["city_name", "latitude", "longitude"]
    rows = parsed.where(F.col("status") == "parsed").select(
        "fetch_id", *carry, F.posexplode(zipped_hours(parsed)).alias("_pos", "_h")
    )
    return rows.select(
        "fetch_id",
        (F.col("_pos") + 1).cast("int").alias("hour_index"),
        *carry,
        F.col("_h.times").alias("time_text"),
        *[F.col(f"_h.{v}").alias(v) for v in HOURLY_VARIABLES],
    )


def truncated_payloads(parsed: DataFrame) -> DataFrame:
    """Parsed responses whose six arrays are not all the same length, with the hours lost."""
    lengths = array_lengths(parsed)
    present = sum((F.col(c).isNotNull().cast("int") for c in ARRAYS), F.lit(0))
    df = parsed.where(F.col("status") == "parsed").select(
        "fetch_id",
        "city_name",
        present.cast("int").alias("arrays_present"),
        F.least(*lengths).cast("int").alias("shortest"),
        F.greatest(*lengths).cast("int").alias("longest"),
    )
    return df.where(F.col("shortest") != F.col("longest")).withColumn(
        "hours_lost", (F.col("longest") - F.col("shortest")).cast("int")
    )
