"""Full and incremental loads of the hourly funnel fact.

``full_load`` turns the whole event store into fact rows and appends them.
``incremental_cycle`` is one change-capture cycle: it compares the source's
latest event second with the mark stored on the fact, and when the source is
ahead it loads the events since the stored mark and stamps them with the new
mark. Like the job it replaces, the cycle only appends: events in the boundary
second are loaded again by the next cycle and events that arrive with a time
before the mark are never loaded. :func:`adfunnel.plans.cycles.recompute_cycle`
is the corrected alternative.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import stage_events
from ..operators.funnel import finish_fact, hourly_funnel
from ..operators.watermarks import mark_literal, read_mark, source_watermark, utc_moment
from ..schemas import EMPTY_WAREHOUSE_MARK
from ..session import run_folder
from ..sources.tables import read_table, scan_tracking_since
from ..sources.warehouse import append_fact, fact_table, read_fact, read_fact_or_empty

log = logging.getLogger(__name__)


def build_fact(tracking: DataFrame, job: DataFrame, merge: str = "by_measures", mark=None, broadcast: bool | None = None) -> DataFrame:
    """Fact rows for every event in ``tracking``, lazily.

    ``mark`` stamps ``latest_modified_time``; by default it is the latest
    event time over all of ``tracking`` (uncounted events included), computed
    as a scalar subquery in the same plan.
    """
    if mark is None:
        mark = source_watermark(tracking).select("latest_ts").scalar()
    else:
        mark = mark_literal(mark)
    return finish_fact(hourly_funnel(stage_events(tracking), merge), job, mark, broadcast)


def full_load(tracking: DataFrame, job: DataFrame, fact_path: str, merge: str = "by_measures") -> DataFrame:
    """Append the fact built from the whole event store, then read the table back."""
    append_fact(build_fact(tracking, job, merge), fact_path)
    return read_fact(tracking.sparkSession, fact_path)


@dataclass
class CycleResult:
    warehouse_mark: object
    source_mark: object
    loaded: bool
    rows: int
    seconds: float


def stored_mark(spark: SparkSession, fact_path: str):
    """The largest ``latest_modified_time`` on the fact, or the empty-fact default (a datetime in UTC)."""
    marks = [p["mark_us"] for p in fact_table(spark, fact_path).parts() if p["mark_us"] is not None]
    return utc_moment(max(marks)) if marks else dt.datetime.fromisoformat(EMPTY_WAREHOUSE_MARK).replace(tzinfo=dt.timezone.utc)


def incremental_cycle(tracking: DataFrame, job: DataFrame, fact_path: str, latest: dt.datetime | None = None) -> tuple[DataFrame, CycleResult]:
    """One change-capture cycle against the fact at ``fact_path``.

    Reads the stored mark M from the fact's log (so a restarted loop continues where
    it stopped) and the source mark S, the latest event time cut to seconds.
    When S is after M, the events with ``ts >= M`` are loaded with S as their
    stamp. Returns the appended rows and a summary with the cycle's duration.

    ``latest`` is a time that no event is after, if the caller knows one; a cycle that
    it shows to have no new data reads no events.
    """
    spark = tracking.sparkSession
    started = time.monotonic()
    m = stored_mark(spark, fact_path)
    if latest is None or latest.replace(microsecond=0) > m.replace(microsecond=0):
        latest = read_mark(tracking, F.max("ts"))
    s = latest and latest.replace(microsecond=0)
    if s is None or s <= m.replace(microsecond=0):
        took = time.monotonic() - started
        log.info("no new data: source mark %s, warehouse mark %s (%.2fs)", s, m, took)
        return read_fact_or_empty(spark, fact_path).limit(0), CycleResult(m, s, False, 0, took)
    append_fact(build_fact(scan_tracking_since(tracking, m), job, mark=s), fact_path)
    appended = read_fact(spark, fact_path).where(F.col("latest_modified_time") == mark_literal(s))
    took = time.monotonic() - started
    log.info("loaded events since %s with mark %s (%.2fs)", m, s, took)
    return appended, CycleResult(m, s, True, -1, took)


def run_change_capture(tracking_reader, job: DataFrame, fact_path: str, cycles: int, pause_seconds: float = 60.0) -> list[CycleResult]:
    """Run ``cycles`` change-capture cycles with a fixed pause between them.

    ``tracking_reader`` is called before each cycle to read the current event
    store. Each cycle reads its mark from the fact, so stopping and starting
    again continues where it stopped.
    """
    results = []
    for i in range(cycles):
        _, result = incremental_cycle(tracking_reader(), job, fact_path)
        results.append(result)
        log.info("cycle %d took %.2fs", i + 1, result.seconds)
        if i + 1 < cycles and pause_seconds > 0:
            time.sleep(pause_seconds)
    return results


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole event store to the hourly fact, appended to a new fact table and read back."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    return full_load(tracking, job, run_folder(spark, "full_load") + "/fact")


def run_full_load_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with one row per grain, bid and spend from clicks, written partitioned by date."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    return full_load(tracking, job, run_folder(spark, "full_load_by_grain") + "/fact", merge="by_grain")


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change-capture cycle into a new, empty fact table; returns the appended rows."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    rows, _ = incremental_cycle(tracking, job, run_folder(spark, "incremental_load") + "/fact")
    return rows


def run_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched hourly fact without writing it: the funnel's question answered lazily."""
    tracking = read_table(spark, data_dir, "tracking")
    job = read_table(spark, data_dir, "job")
    return build_fact(tracking, job)


def _fact_sql(where: str, mark: str) -> str:
    # DuckDB: the literal form of the funnel, four per-stage groupings merged
    # by full outer joins on the grain and both measures.
    keys = "job_id, dates, hours, publisher_id, campaign_id, group_id, bid_set, spend_hour"
    return f"""
WITH s AS (
  SELECT job_id, custom_track, coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id,
         CAST(timezone('UTC', ts) AS DATE) AS dates, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hours
  FROM tracking
  WHERE job_id IS NOT NULL AND custom_track IS NOT NULL {where}
),
m AS (
  SELECT custom_track, job_id, dates, hours, publisher_id, campaign_id, group_id,
         sign(sum(bid)) * floor((200 * abs(sum(bid)) + count(*)) / (2 * count(*))) / 100 AS bid_set,
         CAST(sum(bid) AS BIGINT) AS spend_hour, CAST(count(*) AS BIGINT) AS n
  FROM s GROUP BY custom_track, job_id, dates, hours, publisher_id, campaign_id, group_id
),
c AS (SELECT {keys}, n AS clicks FROM m WHERE custom_track = 'click'),
v AS (SELECT {keys}, n AS conversion FROM m WHERE custom_track = 'conversion'),
q AS (SELECT {keys}, n AS qualified FROM m WHERE custom_track = 'qualified'),
u AS (SELECT {keys}, n AS unqualified FROM m WHERE custom_track = 'unqualified'),
f AS (SELECT * FROM c FULL JOIN v USING ({keys}) FULL JOIN q USING ({keys}) FULL JOIN u USING ({keys}))
SELECT f.job_id, f.dates, f.hours, f.publisher_id, f.campaign_id, f.group_id, f.bid_set, f.spend_hour,
       coalesce(clicks, 0) AS clicks, coalesce(conversion, 0) AS conversion,
       coalesce(qualified, 0) AS qualified_application, coalesce(unqualified, 0) AS disqualified_application,
       'Cassandra' AS sources, ({mark}) AS latest_modified_time, j.company_id
FROM f LEFT JOIN job j ON j.id = f.job_id
"""


FULL_LOAD_SQL = _fact_sql("", "SELECT max(ts) FROM tracking")

INCREMENTAL_LOAD_FROM_EMPTY_SQL = _fact_sql(
    "AND ts >= TIMESTAMPTZ '1998-01-01 23:59:59+00'", "SELECT date_trunc('second', max(ts)) FROM tracking"
)

FULL_LOAD_BY_GRAIN_SQL = """
WITH s AS (
  SELECT job_id, custom_track, coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id,
         CAST(timezone('UTC', ts) AS DATE) AS dates, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hours
  FROM tracking
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
g AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         sum(bid) FILTER (WHERE custom_track = 'click') AS cs,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
         count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application
  FROM s GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT g.job_id, dates, hours, publisher_id, g.campaign_id, g.group_id,
       CASE WHEN clicks > 0 THEN sign(cs) * floor((200 * abs(cs) + clicks) / (2 * clicks)) / 100 ELSE 0.0 END AS bid_set,
       CAST(coalesce(cs, 0) AS BIGINT) AS spend_hour, CAST(clicks AS BIGINT) AS clicks, CAST(conversion AS BIGINT) AS conversion,
       CAST(qualified_application AS BIGINT) AS qualified_application,
       CAST(disqualified_application AS BIGINT) AS disqualified_application,
       'Cassandra' AS sources, (SELECT max(ts) FROM tracking) AS latest_modified_time, j.company_id
FROM g LEFT JOIN job j ON j.id = g.job_id
"""
