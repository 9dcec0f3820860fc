"""Replaying the scheduled incremental refresh over every load run, as one set of Spark jobs.

The scheduled refresh is stateful: at each load run, staging takes the raw rows loaded strictly
after its high-water mark (its latest ``ingested_at``) and replaces rows by observation id; daily
then recomputes the (city, date) groups dated on or after its latest date minus one day. The first
run, runs flagged ``full_refresh`` and runs that find an empty target rebuild both in full.

Replaying that loop run by run would cost a handful of Spark jobs per run. Instead, the replay is
expressed over *versions*: the states each raw key goes through as batches arrive.

1. A version is a key's row after one batch (the last row of that key in the batch). Its visibility
   run ``s`` is the first run whose ``finished_at`` is at or after its load time, found with a
   bucketed range join (runs exploded to the days they cover, equi-joined on the day). It stays the
   key's raw state until the next version becomes visible, run ``e``.
2. At an incremental run, staging can only take versions that first became visible at that run,
   so each version is a candidate at exactly one run; the high-water mark then filters candidates.
   It holds back a version only if a legacy row was loaded after it, as load times follow the runs.
   Marks and lookback dates form a recursion over per-run summaries (one row per run), resolved on
   the driver; that summary is bounded by the length of the run schedule, not by the data.
3. A staging *take* (key, run, values) is valid until the key's next take or the next full build.
   Daily recomputes at run r every group dated on or after the lookback date; within one full-build
   epoch the lookback date never decreases, so the runs at which a take feeds a recompute are one
   contiguous range. The final daily table needs only the end of that range; what single runs wrote is
   produced by exploding it.

Everything that grows with the data (versions, takes, recomputed groups) stays in Spark; window
partitions are per key or per (city, date), whose sizes are bounded by the batches that resend one
hour and by the run schedule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hourfold.functions import ntz_literal, r2
from hourfold.operators.rollup import daily_rollup
from hourfold.schemas import CITY_STATS_COLUMNS, KEY, MEASURES, RAW_COLUMNS, STAGING_COLUMNS
from hourfold.operators.upsert import SOURCE_BATCH, SOURCE_STORED, dealt_rows
from hourfold.plans.warehouse import Warehouse


HOUR = ["city_name", "_date", "observed_at"]  # a raw key with its day, by which the rows are dealt
APPLIED = ["src", "t", "b"]  # the order in which batches are applied


@dataclass
class RunInfo:
    idx: int
    run_id: int
    finished_at: dt.datetime
    rebuild: bool          # first run or full_refresh: staging and daily rebuilt, new epoch
    full_build: bool       # rebuild, or an empty target (also built in full)
    mark: dt.datetime | None
    lookback_start: dt.date | None
    epoch: int
    next_rebuild: int      # index of the next rebuild run, or R + 1
    staging_rows: int = 0


@dataclass
class Replay:
    runs: list[RunInfo]
    run_info: DataFrame      # the same, as a small DataFrame
    takes: DataFrame         # key, run, end, staging columns
    raw: DataFrame           # the raw table as the last run saw it
    daily: DataFrame         # daily after the last run
    feeding: DataFrame       # takes with the last run, _to, that recomputes a daily group from them
    workspace: Warehouse

    @cached_property
    def recomputed(self) -> DataFrame:
        """run, daily columns: every group written at every run. Only audits of single runs need it."""
        each = self.feeding.withColumn("run", F.explode(F.sequence("run", "_to")))
        return self.workspace.save(daily_rollup(each.select("run", *STAGING_COLUMNS), ["run"]), "replay_daily_writes")

    @property
    def last_run(self) -> int:
        return len(self.runs)

    @property
    def staging(self) -> DataFrame:
        """Staging after the last run."""
        return self.staging_after(self.last_run)

    def staging_after(self, run: int) -> DataFrame:
        """Staging as the run at this position (from 1) left it; empty before the first."""
        return self.takes.where((F.col("run") <= run) & (F.col("end") > run)).select(*STAGING_COLUMNS)


def collect_runs(load_runs: DataFrame) -> list:
    """The run schedule, one row per load run, in order."""
    return load_runs.select("run_id", "finished_at", "full_refresh").orderBy("finished_at", "run_id").collect()


def key_versions(legacy_raw: DataFrame, accepted: DataFrame, id_offset: Column, parts: int | None = None) -> DataFrame:
    """One row per (key, batch): the key's raw row after that batch, in apply order.

    Inside a batch the last row is the one with the highest log line id. A NULL measure on it wins over
    earlier values, as the upsert requires. ``_f`` is the key's very first row, which gives its identity;
    ``_usable`` tells whether the row has a temperature.
    Rows are dealt once, by city and day (``_date``); everything later that groups by HOUR stays in place.
    """
    legacy_rows = legacy_raw.select(
        *KEY, F.lit(SOURCE_STORED).alias("src"), F.col("ingested_at").alias("t"), F.lit(0).cast("long").alias("b"),
        F.col("id").alias("_seq"), "latitude", "longitude", *MEASURES,
    )
    batch_rows = accepted.select(
        *KEY, F.lit(SOURCE_BATCH).alias("src"), F.col("ingested_at").alias("t"), F.col("batch_id").alias("b"),
        F.col("reading_id").alias("_seq"), "latitude", "longitude", *MEASURES,
    )
    rows = dealt_rows(legacy_rows.unionByName(batch_rows), parts).withColumn("_usable", F.col("temperature_celsius").isNotNull())
    own_id = F.when(F.col("src") == SOURCE_BATCH, id_offset + F.col("_seq")).otherwise(F.col("_seq")).alias("_fid")
    w = Window.partitionBy(*HOUR).orderBy(*APPLIED, "_seq")
    ranked = rows.withColumns({
        "_f": F.first(F.struct(own_id, "latitude", "longitude")).over(w),
        "_last": ~F.lead(F.struct(*APPLIED)).over(w).eqNullSafe(F.struct(*APPLIED)),
    })
    return ranked.where("_last").select(*HOUR, *APPLIED, *MEASURES, "_usable", "_f")


def _run_days(spark: SparkSession, runs: list) -> DataFrame:
    """Each run's load-time interval (previous finished_at, own finished_at], exploded to days."""
    rows = []
    for i in range(1, len(runs)):
        lo, hi = runs[i - 1].finished_at, runs[i].finished_at
        day = lo.date()
        while day <= hi.date():
            rows.append((day, i + 1, lo, hi))
            day += dt.timedelta(days=1)
    schema = "day date, s int, lo timestamp_ntz, hi timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def load_times_by_run(spark: SparkSession, readings: DataFrame, runs: list) -> DataFrame:
    """The distinct load times of reading batches with the position (from 1) of the run that loaded them.

    Times after the last run belong to none and are left out.
    """
    times = readings.select("ingested_at").distinct()
    if not runs:
        return times.select(F.lit(0).alias("run"), "ingested_at").limit(0)
    t = F.col("ingested_at")
    later = times.join(F.broadcast(_run_days(spark, runs)), (F.to_date(t) == F.col("day")) & (t > F.col("lo")) & (t <= F.col("hi")))
    first = times.where(t <= ntz_literal(runs[0].finished_at)).select(F.lit(1).alias("run"), t)
    return first.unionByName(later.select(F.col("s").alias("run"), t))


def with_visibility(spark: SparkSession, versions: DataFrame, runs: list) -> DataFrame:
    """Add ``s`` (first run that sees the version), ``e`` (first run that sees its successor)
    and the key's identity; drop versions that are never any run's raw state.

    The visibility lookup is a broadcast join on the day of the load time against the run
    schedule's day table, whose size is the schedule's length in days; it keeps the versions'
    partitioning, so the per-key window that follows needs no further shuffle.
    """
    first_finish = runs[0].finished_at
    r_count = len(runs)
    days = _run_days(spark, runs)
    joined = versions.join(
        F.broadcast(days),
        (F.to_date("t") == days["day"]) & (F.col("t") > days["lo"]) & (F.col("t") <= days["hi"]),
        "left",
    )
    seen_first = (F.col("src") == SOURCE_STORED) | (F.col("t") <= ntz_literal(first_finish))
    joined = joined.withColumn("s", F.when(seen_first, F.lit(1)).otherwise(days["s"])).drop("day", "lo", "hi")
    w = Window.partitionBy(*HOUR).orderBy(*APPLIED)
    out = joined.select(
        F.col("_f._fid").alias("id"), *HOUR, "_f.latitude", "_f.longitude", *APPLIED, *MEASURES, "_usable", "s",
        F.coalesce(F.lead("s").over(w), F.lit(r_count + 1)).alias("e"),
    )
    return out.where(F.col("s").isNotNull() & (F.col("s") < F.col("e")))


def _collect_map(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def _late_legacy_marks(spark: SparkSession, legacy_raw: DataFrame, accepted: DataFrame, runs: list, id_offset: Column,
                       rebuild_runs: Column, wh: Warehouse) -> dict[int, dt.datetime]:
    """Per rebuild run, the latest load time of the legacy rows it stages that were loaded after the first run.

    Only the versions of such rows' keys are formed.
    """
    late = F.col("ingested_at") > ntz_literal(runs[0].finished_at)
    keys = wh.save(legacy_raw.where(late).select(*KEY).distinct(), "replay_late_keys")
    if keys.isEmpty():
        return {}
    legacy, batches = (rows.join(keys, KEY, "left_semi") for rows in (legacy_raw, accepted))
    staged = with_visibility(spark, key_versions(legacy, batches, id_offset), runs).where((F.col("src") == SOURCE_STORED) & F.col("_usable"))
    marks = staged.select("t", F.explode(rebuild_runs).alias("run")).groupBy("run").agg(F.max("t").alias("t"))
    return {run: row["t"] for run, row in _collect_map(marks, "run").items()}


def replay(spark: SparkSession, legacy_raw: DataFrame, accepted: DataFrame, load_runs: DataFrame,
           id_offset: Column, lookback_days: int = 1, workspace=None, parts: int | None = None) -> Replay:
    """Replay every load run. The takes are written to ``workspace`` (a Warehouse; a fresh one by
    default): they are read several times, and a written table both prunes columns on every read and
    survives the loss of executors. Readings are dealt once, into ``parts`` parts, on the way to the takes. The same table tells each
    key's last raw state: it is marked on the state's last take, or has a row without a run if it was never taken."""
    wh = workspace or Warehouse(spark, label="replay")
    runs = collect_runs(load_runs)
    if not runs:  # nothing was ever loaded: one run over no rows, which no log shows
        runs = [Row(run_id=None, finished_at=dt.datetime(1970, 1, 1), full_refresh=True)]
        legacy_raw, accepted = legacy_raw.limit(0), accepted.limit(0)
    r_count = len(runs)
    rebuild_idx = [i + 1 for i, r in enumerate(runs) if i == 0 or r.full_refresh]

    rebuild_set = set(rebuild_idx)
    rebuild_arr = F.array(*[F.lit(i) for i in rebuild_idx])
    rebuild_runs = F.filter(rebuild_arr, lambda f: (f >= F.col("s")) & (f < F.col("e")))
    versions = with_visibility(spark, key_versions(legacy_raw, accepted, id_offset, parts), runs)

    # The mark of an incremental run can only hold back its versions if a legacy row was loaded later than
    # the first run: batches that earlier runs saw were loaded before all that this run sees first.
    late_marks = _late_legacy_marks(spark, legacy_raw, accepted, runs, id_offset, rebuild_runs, wh)
    held_back, latest_rebuild = {}, None
    for i in range(1, r_count + 1):
        latest_rebuild = i if i in rebuild_set else latest_rebuild
        held_back[i] = late_marks.get(latest_rebuild)
    run_marks = spark.createDataFrame(
        [(i, held_back[i], i in rebuild_set) for i in range(1, r_count + 1)],
        "run int, mark timestamp_ntz, rebuild boolean",
    )
    # Each version's takes: the run that first sees it, if that run is incremental and the version
    # passes the mark, and every rebuild run during which it is current, in one explode.
    marked = versions.join(F.broadcast(run_marks.withColumnRenamed("run", "s")), "s", "left")
    incremental = (
        F.col("_usable") & (F.col("src") == SOURCE_BATCH) & ~F.col("rebuild") & (F.col("mark").isNull() | (F.col("t") > F.col("mark")))
    )
    take_runs = F.concat(F.when(incremental, F.array(F.col("s"))).otherwise(F.array().cast("array<int>")),
                         F.when(F.col("_usable"), rebuild_runs).otherwise(F.array().cast("array<int>")))
    standing_raw = F.col("e") > r_count
    taken = marked.withColumn("_runs", take_runs).where((F.size("_runs") > 0) | standing_raw)
    # Within a version, the next take is the next rebuild; beyond it, the first take of the key's next version.
    superseded = F.lead(F.get("_runs", 0)).over(Window.partitionBy(*HOUR).orderBy(*APPLIED))
    all_takes = taken.withColumn("_next", superseded).withColumn("run", F.explode_outer("_runs")).withColumn(
        "_is_raw", standing_raw & F.col("run").eqNullSafe(F.array_max("_runs")))

    # Epochs and next rebuilds depend on the schedule alone.
    next_rebuild, epoch_of = {}, {}
    nxt = r_count + 1
    for i in range(r_count, 0, -1):
        next_rebuild[i] = nxt
        if i in rebuild_set:
            nxt = i
    epoch = 0
    for i in range(1, r_count + 1):
        epoch += 1 if i in rebuild_set else 0
        epoch_of[i] = epoch
    schedule = spark.createDataFrame([(i, next_rebuild[i], epoch_of[i]) for i in range(1, r_count + 1)],
                                     "run int, next_rebuild int, epoch int")

    # A take stands until the key's next take or the next rebuild.
    states = wh.save(all_takes.join(F.broadcast(schedule), "run", "left").select(
        "run", F.least("_next", "next_rebuild").alias("end"), "epoch", "id", *KEY, "latitude", "longitude", *MEASURES,
        F.col("t").alias("ingested_at"), F.col("_date").alias("observation_date"), "_is_raw",
    ), "replay_states")
    raw = states.where("_is_raw").select(*RAW_COLUMNS)
    # Staging's fill rules apply to every take: feels-like falls back to the temperature, the other measures to 0.0.
    takes = states.where("run is not null").select(
        "run", "end", "epoch", F.col("id").alias("observation_id"), *KEY, "latitude", "longitude", "temperature_celsius",
        F.coalesce("apparent_temperature", "temperature_celsius").alias("apparent_temperature"),
        *[F.coalesce(m, F.lit(0.0)).alias(m) for m in MEASURES[2:]], "ingested_at", "observation_date",
    )
    stats = _collect_map(takes.groupBy("run").agg(
        F.max("ingested_at").alias("t"), F.max("observation_date").alias("d"), F.count(F.lit(1)).alias("n")), "run")

    # High-water marks: staging's latest load time before the run. Lookback dates: daily's latest date before
    # the run, minus lookback_days.
    infos: list[RunInfo] = []
    mark = epoch_date = None
    for i in range(1, r_count + 1):
        row, stat = runs[i - 1], stats.get(i)
        if i in rebuild_set:
            info = RunInfo(i, row.run_id, row.finished_at, True, True, None, None, epoch_of[i], next_rebuild[i],
                           stat["n"] if stat else 0)
            mark, epoch_date = (stat["t"], stat["d"]) if stat else (None, None)
        else:
            lookback = None if (mark is None or epoch_date is None) else epoch_date - dt.timedelta(days=lookback_days)
            info = RunInfo(i, row.run_id, row.finished_at, False, mark is None, mark, lookback, epoch_of[i],
                           next_rebuild[i], stat["n"] if stat else 0)
            if stat is not None:
                mark = max(filter(None, (mark, stat["t"])), default=None)
                epoch_date = max(filter(None, (epoch_date, stat["d"])), default=None)
        infos.append(info)

    run_info = spark.createDataFrame(
        [(r.idx, r.run_id, r.finished_at, r.rebuild, r.full_build, r.mark, r.lookback_start, r.epoch,
          r.next_rebuild, r.staging_rows) for r in infos],
        "run int, run_id long, finished_at timestamp_ntz, rebuild boolean, full_build boolean, "
        "staging_mark timestamp_ntz, lookback_start date, epoch int, next_rebuild int, staging_rows long",
    )

    # Last run of each epoch at which a date is still inside the lookback window, for the dates
    # that were staged: (epoch, date) pairs joined to the runs of that epoch, so the work is
    # bounded by staged dates times runs, whatever the spread of dates in the data. The result has
    # one row per epoch and date, and the takes stay where they are.
    staged_dates = takes.select("epoch", "observation_date").distinct()
    epoch_runs = run_info.select("run", "epoch", "full_build", "lookback_start")
    qualifies = F.col("full_build") | F.col("lookback_start").isNull() | (F.col("lookback_start") <= F.col("observation_date"))
    last_q = staged_dates.join(F.broadcast(epoch_runs), "epoch").groupBy("epoch", "observation_date").agg(
        F.max(F.when(qualifies, F.col("run"))).alias("last_q"))

    feeding = takes.join(F.broadcast(last_q), ["epoch", "observation_date"]).withColumn(
        "_to", F.least(F.col("end") - 1, F.col("last_q"))
    ).where(F.col("_to") >= F.col("run"))

    # Daily keeps each date as the last epoch's last run that recomputed it left it.
    standing = feeding.where((F.col("epoch") == epoch) & (F.col("_to") == F.col("last_q")))
    daily = daily_rollup(standing.select(*STAGING_COLUMNS))
    return Replay(infos, run_info, takes, raw, daily, feeding, wh)


def group_versions(rep: Replay) -> DataFrame:
    """Daily groups with the run range [run, until) over which each recomputed value stands."""
    r_count = rep.last_run
    ri = F.broadcast(rep.run_info.select("run", "next_rebuild"))
    wg = Window.partitionBy("city_name", "observation_date").orderBy("run")
    g = rep.recomputed.join(ri, "run")
    return g.withColumn(
        "until", F.least(F.coalesce(F.lead("run").over(wg), F.lit(r_count + 1)), F.col("next_rebuild"))
    ).drop("next_rebuild")


# Mergeable partial aggregates of city statistics over daily rows: (name, daily column, kind).
_PARTIALS = [
    ("n", None, "count"),
    ("d_lo", "observation_date", "min"),
    ("d_hi", "observation_date", "max"),
    ("s_t", "avg_temp_celsius", "sum"), ("c_t", "avg_temp_celsius", "count"),
    ("hi_t", "max_temp_celsius", "max"), ("lo_t", "min_temp_celsius", "min"),
    ("s_a", "avg_apparent_temp_celsius", "sum"), ("c_a", "avg_apparent_temp_celsius", "count"),
    ("hi_a", "max_apparent_temp_celsius", "max"), ("lo_a", "min_apparent_temp_celsius", "min"),
    ("s_h", "avg_relative_humidity_pct", "sum"), ("c_h", "avg_relative_humidity_pct", "count"),
    ("s_p", "total_precipitation_mm", "sum"),
    ("s_w", "avg_wind_speed_kmh", "sum"), ("c_w", "avg_wind_speed_kmh", "count"),
]
_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def _partial_aggs():
    out = []
    for name, col, kind in _PARTIALS:
        if kind == "count":
            out.append(F.count(F.lit(1) if col is None else F.col(col)).alias(name))
        else:
            out.append(_MERGE[kind](col).alias(name))
    return out


def _merged(over=None):
    """Merge partials, over a window or as an aggregate."""
    cols = []
    for name, _, kind in _PARTIALS:
        f = _MERGE[kind](name)
        cols.append((f.over(over) if over is not None else f).alias(name))
    return cols


def _finish(partials: DataFrame) -> DataFrame:
    """City statistics from merged partials: the mean of rounded daily means, rounded again."""
    def mean(s, c):
        return F.when(F.col(c) > 0, r2(F.col(s) / F.col(c)))
    return partials.select(
        "run", "city_name",
        F.col("n").cast("long").alias("days_tracked"),
        F.col("d_lo").alias("tracking_start_date"),
        F.col("d_hi").alias("tracking_end_date"),
        mean("s_t", "c_t").alias("avg_temp_celsius"),
        F.col("hi_t").alias("all_time_max_temp_celsius"),
        F.col("lo_t").alias("all_time_min_temp_celsius"),
        r2(F.col("hi_t") - F.col("lo_t")).alias("temp_range_celsius"),
        mean("s_a", "c_a").alias("avg_apparent_temp_celsius"),
        F.col("hi_a").alias("all_time_max_apparent_temp_celsius"),
        F.col("lo_a").alias("all_time_min_apparent_temp_celsius"),
        mean("s_h", "c_h").alias("avg_relative_humidity_pct"),
        r2(F.col("s_p")).alias("total_precipitation_mm"),
        mean("s_w", "c_w").alias("avg_wind_speed_kmh"),
    )


def city_stats_by_run(rep: Replay) -> DataFrame:
    """City statistics after every run, from the daily table as it stood then.

    A daily group's value stands from the run that wrote it until it is rewritten or the next
    rebuild. Within a rebuild epoch, a group's last value stays until the epoch ends, so those
    values only ever accumulate: their contribution is a running aggregate per (city, epoch) over
    runs. Values rewritten within the epoch stand for a few runs and are expanded over them. The
    work is proportional to the daily rows written plus one row per (city, run) of output, not to
    daily rows times runs.
    """
    r_count = rep.last_run
    ri = rep.run_info.select("run", "epoch", "next_rebuild")
    gv = group_versions(rep).join(F.broadcast(ri), "run")
    final = gv.where(F.col("until") == F.col("next_rebuild"))
    passing = gv.where(F.col("until") < F.col("next_rebuild"))

    # Runs of each city's epochs, from its first daily row in the epoch to the epoch's end.
    spans = final.groupBy("city_name", "epoch").agg(F.min("run").alias("first"), F.max("next_rebuild").alias("stop"))
    spans = spans.unionByName(
        passing.groupBy("city_name", "epoch").agg(F.min("run").alias("first"), F.max("next_rebuild").alias("stop"))
    ).groupBy("city_name", "epoch").agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    grid = spans.select("city_name", "epoch", F.explode(F.sequence("first", F.col("stop") - 1)).alias("run"))

    empty = [F.lit(None).cast(t).alias(n) for n, t in _partial_types(final)]
    final_parts = final.groupBy("city_name", "epoch", "run").agg(*_partial_aggs())
    stepped = grid.select("city_name", "epoch", "run", *empty).unionByName(final_parts)
    # A range frame gives every row of one run the same running value; one of them is kept.
    w = Window.partitionBy("city_name", "epoch").orderBy("run").rangeBetween(Window.unboundedPreceding, 0)
    running = stepped.select("city_name", "epoch", "run", *_merged(w)).groupBy("city_name", "run").agg(
        *[F.max(name).alias(name) for name, _, _ in _PARTIALS])

    live = passing.withColumn("run", F.explode(F.sequence("run", F.col("until") - 1)))
    live_parts = live.groupBy("city_name", "run").agg(*_partial_aggs())

    both = running.unionByName(live_parts).groupBy("city_name", "run").agg(*_merged()).where(F.col("n") > 0)
    stats = _finish(both)
    times = F.broadcast(rep.run_info.select("run", "run_id", F.col("finished_at").alias("run_time")))
    return stats.join(times, "run").where(F.col("run") <= r_count).select("run_id", "run_time", *CITY_STATS_COLUMNS)


def _partial_types(daily: DataFrame) -> list[tuple[str, str]]:
    types = dict((f.name, f.dataType.simpleString()) for f in daily.schema.fields)
    out = []
    for name, col, kind in _PARTIALS:
        if kind == "count":
            out.append((name, "bigint"))
        elif kind == "sum":
            out.append((name, "decimal(28,2)"))
        else:
            out.append((name, types[col]))
    return out


def refresh_run_log(rep: Replay) -> DataFrame:
    groups = rep.recomputed.groupBy("run").agg(F.count(F.lit(1)).cast("long").alias("daily_groups"))
    log = rep.run_info.where(F.col("run_id").isNotNull()).join(groups, "run", "left")
    return log.select(
        "run_id", "finished_at", "full_build", "staging_mark", "staging_rows", "lookback_start",
        F.coalesce("daily_groups", F.lit(0)).cast("long").alias("daily_groups"),
    )
