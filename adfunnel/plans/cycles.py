"""Repeated loads over the whole history: change-capture cycles, recompute cycles and a daily backfill.

An event's arrival is the time embedded in its version-1 UUID id. Cycle
``i`` runs at time ``C_i`` and sees the events that had arrived by then.

Change capture (the append-only cycle of :mod:`adfunnel.plans.loads`): the
source mark ``S_i`` is the latest event time seen by ``C_i``, cut to seconds;
a cycle loads when ``S_i`` is after the stored mark, which is always the
previous cycle's ``S``. So the marks are a running maximum over a table with
one row per cycle, and an event with time ``t`` arriving at ``a`` lands in the
first loading cycle at or after ``a`` when ``t`` is at or after that cycle's
stored mark, and again in the next loading cycle when ``t`` lies in the
second that mark names. :func:`change_capture_cycles` computes all cycles'
appended rows in one job from that rule; :func:`adfunnel.plans.loads.run_change_capture`
runs the cycles one by one against a stored fact.

Recompute (the corrected load): each cycle rebuilds every date from the
previous cycle's mark minus a lookback and replaces those date partitions.
A date's final rows therefore come from the last cycle that rebuilt it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.stages import is_stage
from ..functions.time_buckets import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div, utc_date
from ..functions.timeuuid import uuid_time
from ..functions.rounding import round_avg_bid
from ..operators.cleaning import add_time_buckets, fill_event_defaults, filter_stage, filter_valid_events, stage_events
from ..operators.funnel import enrich_company, hourly_funnel, tag_source
from ..operators.watermarks import mark_literal, read_mark, utc_timestamp_literal
from ..schemas import EMPTY_WAREHOUSE_MARK, FACT_COLUMNS, GRAIN, STAGE_COUNT_COLUMNS, STAGES
from ..session import run_folder
from ..sources.tables import read_table
from ..sources.warehouse import read_fact_or_empty, replace_fact_dates
from .loads import build_fact

log = logging.getLogger(__name__)


def with_arrival(tracking: DataFrame) -> DataFrame:
    return tracking.withColumn("_arrival_us", F.unix_micros(uuid_time("create_time")))


def hourly_cycle_grid(tracking: DataFrame, step_micros: int = MICROS_PER_HOUR) -> tuple[int, int]:
    """First cycle time (the first arrival) and the number of cycles, every ``step_micros`` until the last arrival is seen."""
    bounds = with_arrival(tracking).agg(F.min("_arrival_us"), F.max("_arrival_us")).first()
    first, last = bounds[0], bounds[1]
    if first is None:
        return 0, 0
    return first, (last - first + step_micros - 1) // step_micros + 1


def cycle_index(arrival_us: Column, first: int, step: int) -> Column:
    """1-based index of the first cycle at or after the arrival."""
    return (F.lit(1) - floor_div(F.lit(first) - arrival_us, step)).cast("long")


def _stage_rows_keeping(events: DataFrame, key: str) -> DataFrame:
    """Stage events with defaults and time buckets, keeping the column ``key``."""
    return (
        events.transform(filter_valid_events)
        .transform(fill_event_defaults)
        .transform(add_time_buckets)
        .transform(filter_stage)
        .select(key, "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id", "dates", "hours")
    )


def _funnel_per(stage_rows: DataFrame, key: str) -> DataFrame:
    """The funnel rows (merge by grain and measures) computed separately for each value of ``key``."""
    metrics = stage_rows.groupBy(F.col("custom_track").alias("stage"), key, *GRAIN).agg(
        F.sum("bid").alias("_bid_sum"), F.count(F.lit(1)).alias("events")
    )
    metrics = metrics.select(
        "stage", key, *GRAIN, round_avg_bid("_bid_sum", "events").alias("bid_set"),
        F.col("_bid_sum").cast("long").alias("spend_hour"), "events",
    )
    # ``key`` joins the grain: each cycle keeps its own rows.
    solo = F.when(F.col("dates").isNull(), F.col("stage"))
    counts = [
        F.coalesce(F.sum(F.when(F.col("stage") == F.lit(s), F.col("events"))), F.lit(0)).cast("long").alias(STAGE_COUNT_COLUMNS[s])
        for s in STAGES
    ]
    return metrics.groupBy(key, *GRAIN, "bid_set", "spend_hour", solo.alias("_solo")).agg(*counts).drop("_solo")


def cycle_summary(tracking: DataFrame, first: int, n: int, step: int) -> list[tuple[int, int | None, int | None]]:
    """Per cycle: the latest event time and the latest stage-event time seen by then (microseconds).

    One row per cycle reaches the driver: the cycle table grows with the
    span of time covered, not with the number of events.
    """
    rows = with_arrival(tracking).where(F.col("ts").isNotNull())
    stage = F.col("job_id").isNotNull() & is_stage("custom_track")
    per = (
        rows.groupBy(cycle_index(F.col("_arrival_us"), first, step).alias("cycle"))
        .agg(F.max(F.unix_micros("ts")).alias("a"), F.max(F.when(stage, F.unix_micros("ts"))).alias("s"))
        .collect()
    )
    found = {r["cycle"]: (r["a"], r["s"]) for r in per}
    out, best_all, best_stage = [], None, None
    for c in range(1, n + 1):
        a, st = found.get(c, (None, None))
        best_all = a if best_all is None else (best_all if a is None else max(best_all, a))
        best_stage = st if best_stage is None else (best_stage if st is None else max(best_stage, st))
        out.append((c, best_all, best_stage))
    return out


def _seconds(us: int | None) -> int | None:
    return None if us is None else us - us % MICROS_PER_SECOND


def change_capture_marks(tracking: DataFrame, first: int, n: int, step: int) -> DataFrame:
    """One row per cycle: its source mark, the stored mark it compares with, and whether it appends rows.

    A cycle appends when its source mark is after the stored mark and some
    stage event at or after the stored mark has arrived; only then does the
    stored mark move.
    """
    spark = tracking.sparkSession
    stored = spark.range(1).select(F.unix_micros(utc_timestamp_literal(EMPTY_WAREHOUSE_MARK))).first()[0]
    table = []
    for cycle, latest, latest_stage in cycle_summary(tracking, first, n, step):
        mark = _seconds(latest)
        appends = mark is not None and mark > stored and latest_stage is not None and latest_stage >= stored
        table.append((cycle, mark, stored, appends))
        if appends:
            stored = mark
    schema = "cycle long, mark_us long, stored_us long, loads boolean"
    return spark.createDataFrame(table, schema)


def source_marks(tracking: DataFrame, first: int, n: int, step: int) -> DataFrame:
    """One row per cycle that has seen an event: its mark and the previous cycle's mark (NULL for the first)."""
    spark = tracking.sparkSession
    table, prev = [], None
    for cycle, latest, _ in cycle_summary(tracking, first, n, step):
        mark = _seconds(latest)
        if mark is None:
            continue
        table.append((cycle, mark, prev))
        prev = mark
    return spark.createDataFrame(table, "cycle long, mark_us long, prev_us long")


def change_capture_cycles(tracking: DataFrame, job: DataFrame, first: int, n: int, step: int = MICROS_PER_HOUR) -> DataFrame:
    """Every row appended by ``n`` change-capture cycles starting at ``first`` (epoch microseconds)."""
    marks = change_capture_marks(tracking, first, n, step)
    info = F.struct("cycle", "stored_us", "mark_us")
    loading = marks.where("loads")
    # Both windows run over the cycle table, one row per cycle.
    after_l1 = loading.select(F.col("cycle").alias("_l1c"), F.lead(info).over(Window.orderBy("cycle")).alias("_l2"))
    following = Window.orderBy("cycle").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    first_loading = F.min(F.when(F.col("loads"), info)).over(following)
    lookup = marks.select(F.col("cycle").alias("_j"), first_loading.alias("_l1"))
    lookup = lookup.join(after_l1, lookup["_l1"]["cycle"] == after_l1["_l1c"], "left").select("_j", "_l1", "_l2")
    rows = with_arrival(tracking).where(F.col("ts").isNotNull()).withColumn(
        "_j", cycle_index(F.col("_arrival_us"), first, step)
    )
    t = F.unix_micros("ts")
    joined = rows.join(F.broadcast(lookup), "_j")
    hits = F.array(
        F.when(F.col("_l1").isNotNull() & (F.col("_l1.stored_us") <= t), F.col("_l1")),
        F.when(F.col("_l2").isNotNull() & (F.col("_l2.stored_us") <= t), F.col("_l2")),
    )
    exploded = joined.select(*tracking.columns, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_c"))
    per_cycle = exploded.select(*tracking.columns, F.col("_c.cycle").alias("cycle"))
    funnel = _funnel_per(_stage_rows_keeping(per_cycle, "cycle"), "cycle")
    stamps = loading.select("cycle", F.timestamp_micros("mark_us").alias("latest_modified_time"))
    stamped = tag_source(funnel).join(F.broadcast(stamps), "cycle")
    return enrich_company(stamped, job).select(*FACT_COLUMNS)


def recompute_final_dates(tracking: DataFrame, first: int, n: int, lookback_micros: int, step: int = MICROS_PER_HOUR) -> DataFrame:
    """Per event date: the last recompute cycle that rebuilt it, that cycle's time and its mark."""
    # Cycles that have seen no event do nothing.
    marks = source_marks(tracking, first, n, step)
    start_day = F.when(
        F.col("prev_us").isNull(), F.lit(-(1 << 40))
    ).otherwise(floor_div(F.col("prev_us") - F.lit(lookback_micros), MICROS_PER_DAY))
    marks = marks.withColumn("_from_day", start_day)
    days = (
        tracking.where(F.col("ts").isNotNull())
        .select(floor_div(F.unix_micros("ts"), MICROS_PER_DAY).alias("_day"))
        .distinct()
    )
    # Dates x cycles over two small tables: one row per date and cycle that rebuilt it.
    rebuilt = days.crossJoin(F.broadcast(marks)).where(F.col("_from_day") <= F.col("_day"))
    last = rebuilt.groupBy("_day").agg(F.max(F.struct("cycle", "mark_us")).alias("_last"))
    return last.select(
        "_day",
        (F.lit(first) + (F.col("_last.cycle") - 1) * F.lit(step)).alias("_cutoff_us"),
        F.timestamp_micros("_last.mark_us").alias("latest_modified_time"),
    )


def incremental_recompute(
    tracking: DataFrame, job: DataFrame, first: int, n: int, lookback_micros: int = MICROS_PER_DAY, step: int = MICROS_PER_HOUR
) -> DataFrame:
    """The fact after ``n`` recompute cycles: each date as its last rebuilding cycle left it."""
    finals = recompute_final_dates(tracking, first, n, lookback_micros, step)
    rows = with_arrival(tracking).where(F.col("ts").isNotNull()).withColumn(
        "_day", floor_div(F.unix_micros("ts"), MICROS_PER_DAY)
    )
    kept = rows.join(F.broadcast(finals), "_day").where(F.col("_arrival_us") <= F.col("_cutoff_us"))
    funnel = hourly_funnel(stage_events(kept.select(*tracking.columns)))
    stamps = finals.select(F.date_from_unix_date(F.col("_day").cast("int")).alias("dates"), "latest_modified_time")
    stamped = tag_source(funnel).join(F.broadcast(stamps), "dates")
    return enrich_company(stamped, job).select(*FACT_COLUMNS)


def recompute_cycle(tracking_now: DataFrame, job: DataFrame, fact_path: str, previous_mark, lookback: dt.timedelta):
    """One recompute cycle against the fact at ``fact_path``; returns the new mark.

    Rebuilds every date from the date of ``previous_mark - lookback`` (all
    dates when ``previous_mark`` is None) from all events of those dates and
    replaces those date partitions only. Rerunning a cycle changes nothing.
    """
    mark = read_mark(tracking_now, F.date_trunc("second", F.max("ts")))
    if mark is None:
        return previous_mark
    events = tracking_now.where(F.col("ts").isNotNull())
    if previous_mark is not None:
        start = (previous_mark - lookback).date()
        events = events.where(F.col("ts") >= mark_literal(dt.datetime(start.year, start.month, start.day)))
    fact = build_fact(events, job, mark=mark).where(F.col("dates").isNotNull())
    replace_fact_dates(fact, fact_path)
    return mark


def daily_backfill(tracking: DataFrame, job: DataFrame, fact_path: str, done_path: str) -> DataFrame:
    """Rebuild the fact one UTC date at a time, replacing each date's partition and recording it as done.

    Dates already recorded under ``done_path`` are skipped, so a stopped
    backfill resumes; rerunning a date rewrites the same partition.
    """
    spark = tracking.sparkSession
    mark = read_mark(tracking, F.max("ts"))
    days = [r[0] for r in tracking.where(F.col("ts").isNotNull()).select(utc_date("ts").alias("d")).distinct().orderBy("d").collect()]
    done = set()
    try:
        done = {r[0] for r in spark.read.parquet(done_path).select("dates").collect()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    for day in days:
        if day in done:
            continue
        lo = dt.datetime(day.year, day.month, day.day)
        hi = lo + dt.timedelta(days=1)
        events = tracking.where((F.col("ts") >= mark_literal(lo)) & (F.col("ts") < mark_literal(hi)))
        replace_fact_dates(build_fact(events, job, mark=mark), fact_path)
        spark.range(1).select(F.lit(day).alias("dates")).write.mode("append").parquet(done_path)
        log.info("backfilled %s", day)
    return read_fact_or_empty(spark, fact_path)


def run_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    folder = run_folder(spark, "daily_backfill")
    return daily_backfill(tracking, job, f"{folder}/fact", f"{folder}/done")


def run_incremental_load_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows appended by hourly change-capture cycles from the first to the last arrival."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    first, n = hourly_cycle_grid(tracking)
    return change_capture_cycles(tracking, job, first, n)


def run_incremental_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after hourly recompute cycles with a one-day lookback."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    first, n = hourly_cycle_grid(tracking)
    return incremental_recompute(tracking, job, first, n)
