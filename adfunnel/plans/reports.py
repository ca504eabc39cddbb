"""Funnel reports over the event store and the job dimension.

All reports start from the stage events: valid events (job and type present)
whose type is exactly one of the four stages, with NULL bid and ids as 0 and
UTC time buckets. Every report aggregates before it joins the job dimension,
so a hot job is reduced to a few rows before any join or window sees it.
Each report has a DuckDB statement of the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stages import is_stage, stage_count, stage_sum
from ..functions.time_buckets import utc_date, utc_hour_start
from ..operators.cleaning import clean_events, stage_events
from ..operators.funnel import company_lookup, hourly_stage_metrics
from ..operators.ranking import top_k_per_group
from ..operators.watermarks import has_new_data, source_watermark
from ..sources.tables import read_table

# Report column names of the four stage counts.
REPORT_COUNT_NAMES = {"click": "clicks", "conversion": "conversions", "qualified": "qualified", "unqualified": "unqualified"}


def _stage_counts():
    """The four stage counts and the spend over all stage events."""
    counts = [stage_count(s).alias(n) for s, n in REPORT_COUNT_NAMES.items()]
    return counts + [F.sum("bid").cast("long").alias("spend")]


def _with_company(df: DataFrame, job: DataFrame) -> DataFrame:
    companies = company_lookup(job)
    return df.join(companies, df["job_id"] == companies["_job_key"], "left").drop("_job_key")


# DuckDB: the stage events, the common start of the DuckDB statements below.
STAGE_EVENTS_SQL = """
WITH s AS (
  SELECT ts, job_id, custom_track,
         coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id,
         CAST(timezone('UTC', ts) AS DATE) AS dates,
         CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hours
  FROM tracking
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
"""

STAGE_COUNTS_SQL = """
  CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS conversions,
  CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified,
  CAST(count(*) FILTER (WHERE custom_track = 'unqualified') AS BIGINT) AS unqualified,
  CAST(sum(bid) AS BIGINT) AS spend
"""


def daily_job_funnel(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Stage counts and spend per job and UTC date, with the job's company."""
    daily = stage_events(tracking).where(F.col("dates").isNotNull()).groupBy("job_id", "dates").agg(*_stage_counts())
    return _with_company(daily, job).select(
        "job_id", "dates", "clicks", "conversions", "qualified", "unqualified", "spend", "company_id"
    )


DAILY_JOB_FUNNEL_SQL = STAGE_EVENTS_SQL + f"""
, d AS (SELECT job_id, dates, {STAGE_COUNTS_SQL} FROM s WHERE dates IS NOT NULL GROUP BY job_id, dates)
SELECT d.job_id, d.dates, clicks, conversions, qualified, unqualified, spend, j.company_id
FROM d LEFT JOIN job j ON j.id = d.job_id
"""


def company_daily_funnel(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Stage counts, spend and distinct jobs per company and date (unknown company as NULL)."""
    per_job = stage_events(tracking).where(F.col("dates").isNotNull()).groupBy("job_id", "dates").agg(*_stage_counts())
    enriched = _with_company(per_job, job)
    return enriched.groupBy("company_id", "dates").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["clicks", "conversions", "qualified", "unqualified", "spend"]],
        F.count(F.lit(1)).alias("jobs"),
    )


COMPANY_DAILY_FUNNEL_SQL = STAGE_EVENTS_SQL + f"""
SELECT j.company_id, s.dates, {STAGE_COUNTS_SQL}, CAST(count(DISTINCT s.job_id) AS BIGINT) AS jobs
FROM s LEFT JOIN job j ON j.id = s.job_id
WHERE s.dates IS NOT NULL
GROUP BY j.company_id, s.dates
"""


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def campaign_funnel_rates(tracking: DataFrame) -> DataFrame:
    """Whole-period stage counts, spend and rates per campaign (NULL-time events kept)."""
    agg = stage_events(tracking).groupBy("campaign_id").agg(*_stage_counts(), stage_sum("click", "bid").alias("_click_spend"))
    c = F.col
    return agg.select(
        "campaign_id",
        "clicks",
        "conversions",
        "qualified",
        "unqualified",
        "spend",
        _ratio(c("conversions"), c("clicks")).alias("conversion_rate"),
        _ratio(c("qualified"), c("qualified") + c("unqualified")).alias("qualified_rate"),
        _ratio(c("_click_spend"), c("clicks")).alias("cost_per_click"),
        _ratio(c("spend"), c("qualified")).alias("cost_per_qualified"),
    )


CAMPAIGN_FUNNEL_RATES_SQL = STAGE_EVENTS_SQL + f"""
, a AS (SELECT campaign_id, {STAGE_COUNTS_SQL},
        CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS click_spend
        FROM s GROUP BY campaign_id)
SELECT campaign_id, clicks, conversions, qualified, unqualified, spend,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conversion_rate,
       CASE WHEN qualified + unqualified <> 0 THEN qualified / (qualified + unqualified) END AS qualified_rate,
       CASE WHEN clicks <> 0 THEN click_spend / clicks END AS cost_per_click,
       CASE WHEN qualified <> 0 THEN spend / qualified END AS cost_per_qualified
FROM a
"""


def publisher_daily_performance(tracking: DataFrame) -> DataFrame:
    """Stage counts, spend, distinct jobs and share of the day's clicks per publisher and date."""
    s = stage_events(tracking).where(F.col("dates").isNotNull())
    per_job = s.groupBy("publisher_id", "dates", "job_id").agg(*_stage_counts())
    daily = per_job.groupBy("publisher_id", "dates").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["clicks", "conversions", "qualified", "unqualified", "spend"]],
        F.count(F.lit(1)).alias("jobs"),
    )
    totals = daily.groupBy("dates").agg(F.sum("clicks").alias("_day_clicks"))
    return daily.join(totals, "dates").select(
        "publisher_id",
        "dates",
        "clicks",
        "conversions",
        "qualified",
        "unqualified",
        "spend",
        "jobs",
        _ratio(F.col("clicks"), F.col("_day_clicks")).alias("click_share"),
    )


PUBLISHER_DAILY_PERFORMANCE_SQL = STAGE_EVENTS_SQL + f"""
, d AS (SELECT publisher_id, dates, {STAGE_COUNTS_SQL}, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs
        FROM s WHERE dates IS NOT NULL GROUP BY publisher_id, dates)
SELECT publisher_id, dates, clicks, conversions, qualified, unqualified, spend, jobs,
       CASE WHEN sum(clicks) OVER (PARTITION BY dates) <> 0
            THEN clicks / sum(clicks) OVER (PARTITION BY dates) END AS click_share
FROM d
"""


def _click_events(tracking: DataFrame) -> DataFrame:
    return clean_events(tracking).where(F.col("custom_track") == F.lit("click"))


def top_jobs_daily_clicks(tracking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked jobs of each UTC date, ties by job id."""
    clicks = _click_events(tracking).where(F.col("dates").isNotNull()).groupBy("dates", "job_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k_per_group(clicks, ["dates"], [F.col("clicks").desc(), F.col("job_id").asc()], k, split_col="job_id")
    return ranked.select("dates", "rank", "job_id", "clicks")


TOP_JOBS_DAILY_CLICKS_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS dates, job_id, CAST(count(*) AS BIGINT) AS clicks
  FROM tracking WHERE job_id IS NOT NULL AND custom_track = 'click' AND ts IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dates ORDER BY clicks DESC, job_id) AS INTEGER) AS rank FROM c)
SELECT dates, rank, job_id, clicks FROM r WHERE rank <= 10
"""


def company_top_jobs(tracking: DataFrame, job: DataFrame, k: int = 3) -> DataFrame:
    """Each company's ``k`` jobs with the most qualified applications over the period."""
    qualified = (
        clean_events(tracking)
        .where(F.col("custom_track") == F.lit("qualified"))
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("qualified"))
    )
    companies = company_lookup(job).where(F.col("company_id").isNotNull())
    joined = qualified.join(companies, qualified["job_id"] == companies["_job_key"], "inner").drop("_job_key")
    ranked = top_k_per_group(joined, ["company_id"], [F.col("qualified").desc(), F.col("job_id").asc()], k, split_col="job_id")
    return ranked.select("company_id", "rank", "job_id", "qualified")


COMPANY_TOP_JOBS_SQL = """
WITH q AS (
  SELECT job_id, CAST(count(*) AS BIGINT) AS qualified FROM tracking
  WHERE job_id IS NOT NULL AND custom_track = 'qualified' GROUP BY job_id),
r AS (
  SELECT j.company_id, q.job_id, q.qualified,
         CAST(row_number() OVER (PARTITION BY j.company_id ORDER BY q.qualified DESC, q.job_id) AS INTEGER) AS rank
  FROM q JOIN job j ON j.id = q.job_id WHERE j.company_id IS NOT NULL)
SELECT company_id, rank, job_id, qualified FROM r WHERE rank <= 3
"""


def hour_of_day_profile(tracking: DataFrame) -> DataFrame:
    """Events, spend and average events per active day for each stage and UTC hour of day."""
    s = stage_events(tracking).where(F.col("dates").isNotNull())
    days = s.agg(F.count_distinct("dates")).scalar()
    return (
        s.groupBy(F.col("custom_track").alias("stage"), F.col("hours").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("bid").cast("long").alias("spend"))
        .select("stage", "hour", "events", (F.col("events") / days).cast("double").alias("avg_per_day"), "spend")
    )


HOUR_OF_DAY_PROFILE_SQL = STAGE_EVENTS_SQL + """
SELECT custom_track AS stage, hours AS hour, CAST(count(*) AS BIGINT) AS events,
       count(*) / (SELECT count(DISTINCT dates) FROM s WHERE dates IS NOT NULL) AS avg_per_day,
       CAST(sum(bid) AS BIGINT) AS spend
FROM s WHERE dates IS NOT NULL GROUP BY 1, 2
"""


def campaign_spend_running_total(tracking: DataFrame) -> DataFrame:
    """Daily spend per campaign, its running total and the share of the period's spend reached."""
    daily = stage_events(tracking).where(F.col("dates").isNotNull()).groupBy("campaign_id", "dates").agg(F.sum("bid").cast("long").alias("spend"))
    # A campaign has one row per active day, so each window holds at most the period's days.
    running = Window.partitionBy("campaign_id").orderBy("dates").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("campaign_id")
    cum = F.sum("spend").over(running).cast("long")
    total = F.sum("spend").over(whole)
    return daily.select(
        "campaign_id", "dates", "spend", cum.alias("cumulative_spend"), _ratio(cum, total).alias("share_of_total")
    )


CAMPAIGN_SPEND_RUNNING_TOTAL_SQL = STAGE_EVENTS_SQL + """
, d AS (SELECT campaign_id, dates, CAST(sum(bid) AS BIGINT) AS spend FROM s WHERE dates IS NOT NULL GROUP BY 1, 2)
SELECT campaign_id, dates, spend,
       CAST(sum(spend) OVER (PARTITION BY campaign_id ORDER BY dates) AS BIGINT) AS cumulative_spend,
       CASE WHEN sum(spend) OVER (PARTITION BY campaign_id) <> 0
            THEN sum(spend) OVER (PARTITION BY campaign_id ORDER BY dates) / sum(spend) OVER (PARTITION BY campaign_id) END AS share_of_total
FROM d
"""


def job_hourly_spend_change(tracking: DataFrame) -> DataFrame:
    """Each active hour's spend and mean bid per job, against the job's previous active hour."""
    hourly = (
        stage_events(tracking)
        .where(F.col("ts").isNotNull())
        .groupBy("job_id", utc_hour_start("ts").alias("hour_start"))
        .agg(F.sum("bid").cast("long").alias("spend"), F.avg("bid").alias("mean_bid"))
    )
    # One row per job and active hour: a window holds at most the period's hours.
    w = Window.partitionBy("job_id").orderBy("hour_start")
    return hourly.select(
        "job_id",
        "hour_start",
        "spend",
        "mean_bid",
        F.lag("hour_start").over(w).alias("prev_hour"),
        (F.col("spend") - F.lag("spend").over(w)).cast("long").alias("spend_change"),
        (F.col("mean_bid") - F.lag("mean_bid").over(w)).alias("mean_bid_change"),
    )


JOB_HOURLY_SPEND_CHANGE_SQL = STAGE_EVENTS_SQL + """
, h AS (SELECT job_id, date_trunc('hour', timezone('UTC', ts)) AS hour_start, CAST(sum(bid) AS BIGINT) AS spend,
               avg(bid) AS mean_bid FROM s WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT job_id, hour_start, spend, mean_bid,
       lag(hour_start) OVER w AS prev_hour,
       CAST(spend - lag(spend) OVER w AS BIGINT) AS spend_change,
       mean_bid - lag(mean_bid) OVER w AS mean_bid_change
FROM h WINDOW w AS (PARTITION BY job_id ORDER BY hour_start)
"""


def job_trailing_conversion_rate(tracking: DataFrame, days: int = 7) -> DataFrame:
    """Clicks, conversions and their ratio over the trailing ``days`` calendar days per job."""
    daily = (
        stage_events(tracking)
        .where(F.col("dates").isNotNull())
        .groupBy("job_id", "dates")
        .agg(stage_count("click").alias("_c"), stage_count("conversion").alias("_v"))
        .withColumn("_day", F.unix_date("dates"))
    )
    # Range frame on the day number, so missing days count as zero.
    w = Window.partitionBy("job_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    clicks = F.sum("_c").over(w).cast("long")
    conv = F.sum("_v").over(w).cast("long")
    return daily.select("job_id", "dates", clicks.alias("clicks_7d"), conv.alias("conversions_7d"), _ratio(conv, clicks).alias("rate_7d"))


JOB_TRAILING_CONVERSION_RATE_SQL = STAGE_EVENTS_SQL + """
, d AS (SELECT job_id, dates, count(*) FILTER (WHERE custom_track = 'click') AS c,
               count(*) FILTER (WHERE custom_track = 'conversion') AS v
        FROM s WHERE dates IS NOT NULL GROUP BY 1, 2)
SELECT a.job_id, a.dates, CAST(sum(b.c) AS BIGINT) AS clicks_7d, CAST(sum(b.v) AS BIGINT) AS conversions_7d,
       CASE WHEN sum(b.c) <> 0 THEN sum(b.v) / sum(b.c) END AS rate_7d
FROM d a JOIN d b ON a.job_id = b.job_id AND b.dates BETWEEN a.dates - INTERVAL 6 DAY AND a.dates
GROUP BY a.job_id, a.dates
"""


def daily_active_jobs(tracking: DataFrame) -> DataFrame:
    """Distinct clicked jobs and publishers, and clicks, per UTC date."""
    clicks = _click_events(tracking).where(F.col("dates").isNotNull())
    per_pair = clicks.groupBy("dates", "job_id", "publisher_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("dates").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("publisher_id").alias("publishers"),
        F.sum("_n").cast("long").alias("clicks"),
    )


DAILY_ACTIVE_JOBS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dates, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs,
       CAST(count(DISTINCT coalesce(publisher_id, 0)) AS BIGINT) AS publishers, CAST(count(*) AS BIGINT) AS clicks
FROM tracking WHERE job_id IS NOT NULL AND ts IS NOT NULL AND custom_track = 'click'
GROUP BY 1
"""


def new_jobs_first_click(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Jobs whose first ever click falls on each date, per company."""
    first = (
        _click_events(tracking)
        .where(F.col("ts").isNotNull())
        .groupBy("job_id")
        .agg(F.min("ts").alias("_first"))
        .withColumn("dates", utc_date("_first"))
    )
    return _with_company(first, job).groupBy("dates", "company_id").agg(F.count(F.lit(1)).alias("new_jobs"))


NEW_JOBS_FIRST_CLICK_SQL = """
WITH f AS (SELECT job_id, CAST(timezone('UTC', min(ts)) AS DATE) AS dates FROM tracking
           WHERE job_id IS NOT NULL AND ts IS NOT NULL AND custom_track = 'click' GROUP BY job_id)
SELECT f.dates, j.company_id, CAST(count(*) AS BIGINT) AS new_jobs
FROM f LEFT JOIN job j ON j.id = f.job_id GROUP BY 1, 2
"""


def daily_stage_totals(tracking: DataFrame) -> DataFrame:
    """Rows, valid rows and valid spend per UTC date and event type as stored."""
    valid = F.col("job_id").isNotNull()
    return (
        tracking.groupBy(utc_date("ts").alias("dates"), "custom_track")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("job_id").alias("valid_events"),
            F.coalesce(F.sum(F.when(valid, F.coalesce(F.col("bid"), F.lit(0)))), F.lit(0)).cast("long").alias("spend"),
        )
        .withColumn("is_stage", F.coalesce(is_stage("custom_track"), F.lit(False)))
    )


DAILY_STAGE_TOTALS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dates, custom_track, CAST(count(*) AS BIGINT) AS events,
       CAST(count(job_id) AS BIGINT) AS valid_events,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE job_id IS NOT NULL), 0) AS BIGINT) AS spend,
       coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS is_stage
FROM tracking GROUP BY 1, 2
"""


def attribution_mismatch(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Per known job: stage events and how many carry another campaign or group than the job's."""
    combos = stage_events(tracking).groupBy("job_id", "campaign_id", "group_id").agg(F.count(F.lit(1)).alias("_n"))
    dims = job.select(F.col("id").alias("_job_key"), F.col("campaign_id").alias("_jc"), F.col("group_id").alias("_jg"))
    joined = combos.join(dims, combos["job_id"] == dims["_job_key"], "inner")
    differs = (F.col("_jc").isNotNull() & (F.col("campaign_id") != F.col("_jc"))) | (
        F.col("_jg").isNotNull() & (F.col("group_id") != F.col("_jg"))
    )
    agg = joined.groupBy("job_id").agg(
        F.sum("_n").cast("long").alias("stage_events"),
        F.coalesce(F.sum(F.when(differs, F.col("_n"))), F.lit(0)).cast("long").alias("mismatched"),
    )
    return agg.withColumn("mismatch_rate", _ratio(F.col("mismatched"), F.col("stage_events")))


ATTRIBUTION_MISMATCH_SQL = STAGE_EVENTS_SQL + """
SELECT s.job_id, CAST(count(*) AS BIGINT) AS stage_events,
       CAST(count(*) FILTER (WHERE (j.campaign_id IS NOT NULL AND s.campaign_id <> j.campaign_id)
                               OR (j.group_id IS NOT NULL AND s.group_id <> j.group_id)) AS BIGINT) AS mismatched,
       count(*) FILTER (WHERE (j.campaign_id IS NOT NULL AND s.campaign_id <> j.campaign_id)
                           OR (j.group_id IS NOT NULL AND s.group_id <> j.group_id)) / count(*) AS mismatch_rate
FROM s JOIN job j ON j.id = s.job_id GROUP BY s.job_id
"""


def campaign_spend_anomalies(tracking: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Campaign hours whose spend is more than ``threshold`` population standard deviations from the campaign mean."""
    hourly = (
        stage_events(tracking)
        .where(F.col("ts").isNotNull())
        .groupBy("campaign_id", utc_hour_start("ts").alias("hour_start"))
        .agg(F.sum("bid").cast("long").alias("spend"))
    )
    # One row per campaign and active hour: bounded by the period's hours.
    w = Window.partitionBy("campaign_id")
    scored = hourly.select(
        "campaign_id",
        "hour_start",
        "spend",
        F.avg("spend").over(w).alias("mean_spend"),
        F.stddev_pop("spend").over(w).alias("stddev_spend"),
    ).withColumn("z", (F.col("spend") - F.col("mean_spend")) / F.col("stddev_spend"))
    return scored.where((F.col("stddev_spend") > 0) & (F.abs(F.col("z")) > threshold))


CAMPAIGN_SPEND_ANOMALIES_SQL = STAGE_EVENTS_SQL + """
, h AS (SELECT campaign_id, date_trunc('hour', timezone('UTC', ts)) AS hour_start, CAST(sum(bid) AS BIGINT) AS spend
        FROM s WHERE ts IS NOT NULL GROUP BY 1, 2),
z AS (SELECT *, avg(spend) OVER (PARTITION BY campaign_id) AS mean_spend,
             stddev_pop(spend) OVER (PARTITION BY campaign_id) AS stddev_spend FROM h)
SELECT campaign_id, hour_start, spend, mean_spend, stddev_spend, (spend - mean_spend) / stddev_spend AS z
FROM z WHERE stddev_spend > 0 AND abs((spend - mean_spend) / stddev_spend) > 3
"""


def funnel_rollup(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Stage counts and spend per company and campaign, company subtotals and a grand total."""
    per_job = stage_events(tracking).groupBy("job_id", "campaign_id").agg(*_stage_counts())
    enriched = _with_company(per_job, job)
    measures = ["clicks", "conversions", "qualified", "unqualified", "spend"]
    rolled = enriched.rollup("company_id", "campaign_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in measures], F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "campaign").when(F.col("_gid") == 1, "company").otherwise("total")
    return rolled.select(level.alias("level"), "company_id", "campaign_id", *measures)


FUNNEL_ROLLUP_SQL = STAGE_EVENTS_SQL + f"""
, e AS (SELECT j.company_id, s.* FROM s LEFT JOIN job j ON j.id = s.job_id)
SELECT 'campaign' AS level, company_id, campaign_id, {STAGE_COUNTS_SQL} FROM e GROUP BY company_id, campaign_id
UNION ALL
SELECT 'company', company_id, NULL, {STAGE_COUNTS_SQL} FROM e GROUP BY company_id
UNION ALL
SELECT 'total', NULL, NULL, {STAGE_COUNTS_SQL} FROM e
"""


def publisher_campaign_reach(tracking: DataFrame) -> DataFrame:
    """Clicks, distinct jobs and share of the campaign's clicks per campaign and publisher."""
    clicks = _click_events(tracking)
    per_job = clicks.groupBy("campaign_id", "publisher_id", "job_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_job.groupBy("campaign_id", "publisher_id").agg(F.sum("_n").cast("long").alias("clicks"), F.count(F.lit(1)).alias("jobs"))
    totals = pairs.groupBy("campaign_id").agg(F.sum("clicks").alias("_campaign_clicks"))
    return pairs.join(totals, "campaign_id").select(
        "campaign_id", "publisher_id", "clicks", "jobs", (F.col("clicks") / F.col("_campaign_clicks")).alias("share")
    )


PUBLISHER_CAMPAIGN_REACH_SQL = STAGE_EVENTS_SQL + """
, p AS (SELECT campaign_id, publisher_id, CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs
        FROM s WHERE custom_track = 'click' GROUP BY 1, 2)
SELECT campaign_id, publisher_id, clicks, jobs, clicks / sum(clicks) OVER (PARTITION BY campaign_id) AS share FROM p
"""


def stage_hourly_metrics(tracking: DataFrame) -> DataFrame:
    """Per stage and grain: rounded mean bid, spend and event count."""
    return hourly_stage_metrics(stage_events(tracking))


HOURLY_STAGE_METRICS_SQL = STAGE_EVENTS_SQL + """
SELECT custom_track AS stage, job_id, dates, hours, publisher_id, campaign_id, group_id,
       sign(sum(bid)) * floor((200 * abs(sum(bid)) + count(*)) / (2 * count(*))) / 100 AS bid_set,
       CAST(sum(bid) AS BIGINT) AS spend_hour, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY custom_track, job_id, dates, hours, publisher_id, campaign_id, group_id
"""

CLEAN_EVENTS_SQL = """
SELECT ts, job_id, custom_track, coalesce(bid, 0) AS bid, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, coalesce(publisher_id, 0) AS publisher_id,
       CAST(timezone('UTC', ts) AS DATE) AS dates, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hours
FROM tracking WHERE job_id IS NOT NULL AND custom_track IS NOT NULL
"""

SOURCE_WATERMARK_SQL = """
SELECT max(ts) AS latest_ts, date_trunc('second', max(ts)) AS latest_second FROM tracking
"""

HAS_NEW_DATA_SQL = """
SELECT date_trunc('second', max(ts)) AS source_mark, TIMESTAMPTZ '1998-01-01 23:59:59+00' AS warehouse_mark,
       coalesce(date_trunc('second', max(ts)) > TIMESTAMPTZ '1998-01-01 23:59:59+00', false) AS has_new
FROM tracking
"""


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_daily_job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_job_funnel(*_tables(spark, data_dir, "tracking", "job"))


def run_company_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_daily_funnel(*_tables(spark, data_dir, "tracking", "job"))


def run_campaign_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_funnel_rates(*_tables(spark, data_dir, "tracking"))


def run_publisher_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_daily_performance(*_tables(spark, data_dir, "tracking"))


def run_top_jobs_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_jobs_daily_clicks(*_tables(spark, data_dir, "tracking"))


def run_company_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_top_jobs(*_tables(spark, data_dir, "tracking", "job"))


def run_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_of_day_profile(*_tables(spark, data_dir, "tracking"))


def run_campaign_spend_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_spend_running_total(*_tables(spark, data_dir, "tracking"))


def run_job_hourly_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_hourly_spend_change(*_tables(spark, data_dir, "tracking"))


def run_job_trailing_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_trailing_conversion_rate(*_tables(spark, data_dir, "tracking"))


def run_daily_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_jobs(*_tables(spark, data_dir, "tracking"))


def run_new_jobs_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_jobs_first_click(*_tables(spark, data_dir, "tracking", "job"))


def run_daily_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stage_totals(*_tables(spark, data_dir, "tracking"))


def run_attribution_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution_mismatch(*_tables(spark, data_dir, "tracking", "job"))


def run_campaign_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_spend_anomalies(*_tables(spark, data_dir, "tracking"))


def run_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_rollup(*_tables(spark, data_dir, "tracking", "job"))


def run_publisher_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_campaign_reach(*_tables(spark, data_dir, "tracking"))


def run_hourly_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_hourly_metrics(*_tables(spark, data_dir, "tracking"))


def run_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(*_tables(spark, data_dir, "tracking"))


def run_source_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_watermark(*_tables(spark, data_dir, "tracking"))


def run_has_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load gate against an empty warehouse (the default mark)."""
    return has_new_data(*_tables(spark, data_dir, "tracking"))
