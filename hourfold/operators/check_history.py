"""The result of every data check after every load run, from one replay of all runs.

Each staged row and each daily value stands for a range of runs. Only rows that break a check are looked
at: they count from the run that brought them until the run that replaced them, as a running total over the
schedule. City statistics are few and are checked as they were after each run.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.operators import replay as rp
from hourfold.operators.quality import UNIQUE, row_checks
from hourfold.operators.ranking import extreme_days

REPORT_COLUMNS = ["run_id", "run_time", "table_name", "column_name", "check_name", "failures", "passed"]


def _steps(rows: DataFrame, table: str, until: str) -> DataFrame:
    """Failures that start (positive) and end (negative) at a run, per check."""
    checks = row_checks(table)
    breaking = rows.where(reduce(or_, checks.values()))
    change = F.explode(F.array(F.struct(F.col("run").alias("at"), F.lit(1).alias("sign")), F.struct(F.col(until).alias("at"), F.lit(-1).alias("sign"))))
    flagged = breaking.select(*[F.coalesce(broken, F.lit(False)).cast("int").alias(name) for name, broken in checks.items()], change.alias("_c"))
    wide = flagged.groupBy(F.col("_c.at").alias("run")).agg(*[F.sum(F.col("_c.sign") * F.col(f"`{name}`")).alias(name) for name in checks])
    return wide.unpivot("run", list(checks), "check", "change").withColumn("table_name", F.lit(table))


def _per_run(rows: DataFrame, table: str) -> DataFrame:
    """Failures of a table of which each run has its own rows."""
    checks = row_checks(table)
    wide = rows.groupBy("run").agg(*[F.count_if(broken).alias(name) for name, broken in checks.items()])
    return wide.unpivot("run", list(checks), "check", "failures").withColumn("table_name", F.lit(table))


def _repeated_ids(rep: rp.Replay) -> DataFrame:
    """Per run, observation ids on more than one staged row; only ids that ever belong to several keys are expanded."""
    key = F.struct("city_name", "observed_at")
    ids = rep.takes.groupBy("observation_id").agg(F.min(key).alias("_a"), F.max(key).alias("_b"))
    # Stored, so that their number is known: a few ids are sent to the takes, which then stay in place.
    several = rep.workspace.save(ids.where("_a != _b and observation_id is not null").select("observation_id"), "replay_repeated_ids")
    standing = rep.takes.join(several, "observation_id").select("observation_id", F.explode(F.sequence("run", F.col("end") - 1)).alias("run"))
    per_run = standing.groupBy("run", "observation_id").count().where("count > 1").groupBy("run").agg(F.count("*").alias("failures"))
    return per_run.select("run", F.lit("unique|observation_id").alias("check"), "failures", F.lit("staging").alias("table_name"))


def checks_by_run(rep: rp.Replay, stats_by_run: DataFrame) -> DataFrame:
    """All 36 checks after each run. ``stats_by_run``: the city statistics as they stood after each run."""
    spark = rep.staging.sparkSession
    daily = rp.group_versions(rep)
    steps = _steps(rep.takes, "staging", "end").unionByName(_steps(daily, "daily", "until"))
    runs = rep.run_info.where("run_id is not null").select("run", "run_id", F.col("finished_at").alias("run_time"))
    checks = [(t, *name.split("|")) for t in ("staging", "daily", "city_stats", "extreme_days") for name in row_checks(t)]
    checks += [(table, "unique", column) for table, column in UNIQUE]
    grid = runs.crossJoin(spark.createDataFrame(checks, "table_name string, check_name string, column_name string"))  # runs times 36
    grid = grid.withColumn("check", F.concat_ws("|", "check_name", "column_name"))

    at = ["run", "table_name", "check"]
    so_far = Window.partitionBy("table_name", "check").orderBy("run")
    standing = grid.join(steps, at, "left").select(*at, F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("failures"))
    stats = stats_by_run.join(F.broadcast(runs.select("run", "run_id")), "run_id")
    # Days are extreme within their city, so of these checks only those of nameless cities can fail.
    nameless = daily.where(F.col("city_name").isNull()).withColumn("run", F.explode(F.sequence("run", F.col("until") - 1)))
    others = _per_run(stats, "city_stats").unionByName(_per_run(extreme_days(nameless, partition=["run"]), "extreme_days"))
    others = others.unionByName(_repeated_ids(rep)).withColumnRenamed("failures", "more")
    found = grid.join(standing, at).join(others, at, "left").withColumn("failures", (F.col("failures") + F.coalesce("more", F.lit(0))).cast("long"))
    return found.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def with_failing_since(reports: DataFrame) -> DataFrame:
    """Add when the unbroken series of failing runs began that a failing check's run belongs to."""
    order = Window.partitionBy("table_name", "column_name", "check_name").orderBy("run_time", "run_id")
    series = reports.withColumn("_passes", F.count_if("passed").over(order))
    same = Window.partitionBy("table_name", "column_name", "check_name", "_passes")
    since = F.min(F.when(~F.col("passed"), F.col("run_time"))).over(same)
    return series.withColumn("failing_since", F.when(~F.col("passed"), since)).select(*REPORT_COLUMNS, "failing_since")
