"""From the event topic to the warehouse: loads over the ingested store, and checks of what arrives where."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stages import is_stage
from ..functions.time_buckets import MICROS_PER_DAY, floor_div, seconds_between, utc_date
from ..operators.messages import decode_records, latest_per_id, storable
from ..operators.watermarks import utc_moment
from ..plans.loads import CycleResult, build_fact, incremental_cycle, stored_mark
from ..schemas import TRACKING_COLUMNS
from ..session import run_folder
from ..sources.parts import PartTable
from ..sources.tables import read_table
from ..sources.topic import read_topic_stream
from ..sources.warehouse import read_fact_or_empty, replace_fact_dates
from .ingest import StreamPaths, batch_path, event_table, run_stream, stream_ingest
from .jobs import topic_stream

#: Files of a replayed day that are ingested in one batch.
FILES_PER_REPLAY = 64
CYCLE_SCHEMA = "cycle int, loaded boolean, seconds double"


def midnights(messages: DataFrame) -> list[int]:
    """Every UTC midnight, in epoch microseconds, from the first after the earliest record to the first after the latest."""
    day = floor_div(F.unix_micros("timestamp"), MICROS_PER_DAY)
    first, last = messages.agg(F.min(day), F.max(day)).first()
    return [] if first is None else [(int(d) + 1) * MICROS_PER_DAY for d in range(int(first), int(last) + 1)]


def _done(spark: SparkSession, path: str) -> int:
    """How many cycles the log at ``path`` lists."""
    try:
        return spark.read.schema(CYCLE_SCHEMA).parquet(path).agg(F.coalesce(F.max("cycle") + 1, F.lit(0))).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def replay(messages: DataFrame, times: list[int], i: int, paths: StreamPaths, topic: str) -> None:
    """Ingest the records that arrived before ``times[i]`` and not before the time in front of it."""
    arrived = F.unix_micros("timestamp")
    new = messages.where(arrived < times[i]) if i == 0 else messages.where((arrived >= times[i - 1]) & (arrived < times[i]))
    new.write.mode("overwrite").parquet(f"{topic}/{i:06d}")
    stream_ingest(read_topic_stream(messages.sparkSession, f"{topic}/*", max_files_per_trigger=FILES_PER_REPLAY), paths)


def events_since(store: PartTable, mark: dt.datetime) -> DataFrame:
    """The stored events of every bucket that may hold one at or after ``mark``; the store's log tells which.

    All records of an id share a bucket, so each event is the same as in the whole store.
    """
    since = (mark - utc_moment(0)) // dt.timedelta(microseconds=1)
    live = store.parts()
    recent = {p["bucket"] for p in live if p["latest_us"] is not None and p["latest_us"] >= since}
    return store.merge(store.read([p for p in live if p["bucket"] in recent])).select(*TRACKING_COLUMNS)


def topic_to_fact(
    messages: DataFrame, job: DataFrame, root: str, times: list[int], pause_seconds: float = 60.0, most: int | None = None
) -> list[CycleResult]:
    """Replay ``messages`` up to each of ``times`` into the event store, and load the fact from the store each time.

    Under ``root`` lie the topic as far as it has been replayed, the event store, its
    rejects, the stream's checkpoint, the fact and a log of the cycles with their
    durations. A new call goes on after the last logged cycle; a cycle that stopped
    half-way is repeated, which changes neither store nor fact. ``pause_seconds`` pass
    between one cycle and the next. ``most`` limits the cycles of one call.
    """
    spark = messages.sparkSession
    paths = StreamPaths.under(root)
    start = _done(spark, f"{root}/cycles")
    end = len(times) if most is None else min(len(times), start + most)
    store = event_table(spark, paths.store)
    results: list[CycleResult] = []
    for i in range(start, end):
        replay(messages, times, i, paths, f"{root}/topic")
        # The log of the store tells if there is anything new; only then are events read.
        latest = max((p["latest_us"] for p in store.parts() if p["latest_us"] is not None), default=0)
        events = events_since(store, stored_mark(spark, f"{root}/fact"))
        _, result = incremental_cycle(events, job, f"{root}/fact", utc_moment(latest))
        results.append(result)
        log = spark.range(1).select(F.lit(i).alias("cycle"), F.lit(result.loaded).alias("loaded"), F.lit(result.seconds).alias("seconds"))
        log.write.mode("append").parquet(f"{root}/cycles")
        if i + 1 < end and pause_seconds > 0:
            time.sleep(pause_seconds)
    return results


def run_topic_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that daily loads from the ingested store append to a new fact."""
    root = run_folder(spark, "topic_to_fact")
    messages = read_table(spark, data_dir, "messages")
    topic_to_fact(messages, read_table(spark, data_dir, "job"), root, midnights(messages), pause_seconds=0)
    return read_fact_or_empty(spark, f"{root}/fact")


def recompute_touched_dates(spark: SparkSession, store: str, job: DataFrame, fact_path: str, after: int = -1) -> int:
    """Rebuild the dates whose events changed in the batches after ``after``; returns the last batch.

    The store's log says which parts are new and which event dates each bucket holds,
    so only the buckets of those dates are read. An id that moved to another date
    changes both. Events without a time are left out.
    """
    table = event_table(spark, store)
    added = table.added_after(after)
    if not added:
        return after
    days = {d for p in added for d in p["event_days"]}
    older = table.parts({p["bucket"] for p in added}, before=after + 1)
    if older:
        moved = table.read(older).join(table.read(added).select("create_time"), "create_time", "left_semi")
        days |= {r[0] for r in moved.where("ts is not null").select(floor_div(F.unix_micros("ts"), MICROS_PER_DAY)).distinct().collect()}
    live = table.parts()
    buckets = {p["bucket"] for p in live if days & set(p["event_days"])}
    events = table.merge(table.read([p for p in live if p["bucket"] in buckets]))
    dates = [str(dt.date(1970, 1, 1) + dt.timedelta(days=d)) for d in sorted(days)]
    touched = events.where(utc_date("ts").cast("string").isin(dates)).select(*TRACKING_COLUMNS)
    latest = max((p["latest_us"] for p in live if p["latest_us"] is not None), default=0)
    replace_fact_dates(build_fact(touched, job, mark=utc_moment(latest)), fact_path, dates)
    return table.state()["batch"]


def run_topic_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after daily recomputes that rebuild only the dates whose events changed."""
    root = run_folder(spark, "topic_recompute")
    messages, job, paths = read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "job"), StreamPaths.under(root)
    times, done = midnights(messages), -1
    for i in range(len(times)):
        replay(messages, times, i, paths, f"{root}/topic")
        done = recompute_touched_dates(spark, paths.store, job, f"{root}/fact", done)
    return read_fact_or_empty(spark, f"{root}/fact")


def topic_funnel_audit(messages: DataFrame) -> DataFrame:
    """Per broker date, how many records the funnel counts and where the others drop out.

    Records that the store keeps are counted on the date of the kept record; the
    other storable records of a date were replaced.
    """
    decoded = decode_records(messages)
    date = utc_date("timestamp").alias("dates")
    arrived = decoded.groupBy(date).agg(F.count(F.lit(1)).alias("records"), F.count_if(~storable(decoded)).alias("rejected"))
    kept = latest_per_id(decoded.where(storable(decoded)), ["timestamp"])
    usable = F.col("job_id").isNotNull() & F.col("custom_track").isNotNull()
    stored = kept.groupBy(date).agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & ~is_stage("custom_track")).alias("uncounted"),
        F.count_if(usable & is_stage("custom_track")).alias("counted"),
    )
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    replaced = (F.col("records") - F.col("rejected") - F.coalesce("stored", F.lit(0))).alias("replaced")
    return arrived.join(stored, "dates", "left").select("dates", "records", "rejected", replaced, n("unusable"), n("uncounted"), n("counted"))


def run_topic_funnel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_funnel_audit(read_table(spark, data_dir, "messages"))


def funnel_lag_stream(stream: DataFrame, partials: str, checkpoint: str, interval: dt.timedelta, available_now: bool = True):
    """Write, per trigger interval and event id, what :func:`read_funnel_lag` needs."""
    step = interval // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch)
        start = F.timestamp_micros(floor_div(F.unix_micros("timestamp"), step) * step).alias("batch_start")
        part = decoded.where(storable(decoded)).groupBy(start, "create_time").agg(
            F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("earliest"), F.max("ts").alias("latest_ts")
        )
        part.write.mode("overwrite").parquet(batch_path(partials, batch_id))

    return run_stream(stream, process, checkpoint, available_now)


def read_funnel_lag(spark: SparkSession, partials: str, interval: dt.timedelta) -> DataFrame:
    """Per trigger interval, how far a funnel refreshed at its end trails the event store just before."""
    ids = spark.read.parquet(partials).groupBy("batch_start", "create_time").agg(
        F.sum("records").alias("records"), F.min("earliest").alias("earliest"), F.max("latest_ts").alias("latest_ts")
    )
    batches = ids.groupBy("batch_start").agg(
        F.sum("records").alias("pending_records"),
        F.count(F.lit(1)).alias("pending_events"),
        F.min("earliest").alias("earliest"),
        F.max("latest_ts").alias("latest_ts"),
    )
    # One row per interval, so the window's size depends on the period alone.
    order = Window.orderBy("batch_start")
    end = F.col("batch_start") + F.lit(interval)
    marked = batches.withColumns(
        {
            "oldest_wait_seconds": seconds_between(end, "earliest"),
            "store_mark": F.max("latest_ts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "funnel_mark": F.max("latest_ts").over(order.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return marked.withColumn("mark_gap_seconds", seconds_between("store_mark", "funnel_mark")).drop("earliest", "latest_ts")


def run_stream_funnel_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel's lag for a trigger every 15 minutes."""
    root, interval = run_folder(spark, "stream_funnel_lag"), dt.timedelta(minutes=15)
    funnel_lag_stream(topic_stream(spark, data_dir), f"{root}/partials", f"{root}/checkpoint", interval)
    return read_funnel_lag(spark, f"{root}/partials", interval)
