"""Cheap estimates over the whole history: sketches, quantiles, top jobs and samples.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), lag
quantiles its Greenwald-Khanna summary (``percentile_approx``); both merge
partial sketches map-side, so no task sees more than its own rows. The
sampled funnel draws rows by a seeded hash of the event id, so the sample does
not depend on how the table is split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stages import is_stage
from ..functions.time_buckets import utc_date
from ..functions.timeuuid import uuid_time
from ..operators.cleaning import stage_events
from ..schemas import EVENT_CONTENT_COLUMNS
from ..sources.tables import read_table

# Relative standard error asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_jobs_per_publisher_day(tracking: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per publisher and UTC date: estimated distinct jobs and the exact stage-event count."""
    s = stage_events(tracking).where(F.col("dates").isNotNull())
    return s.groupBy("publisher_id", "dates").agg(
        F.approx_count_distinct("job_id", rsd).alias("approx_jobs"), F.count(F.lit(1)).alias("events")
    )


def content_hash(cols: list[str]) -> Column:
    """A 64-bit hash of the columns in which NULL differs from every value and from other positions' NULLs."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def approx_distinct_events_per_day(tracking: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC date: rows, estimated distinct ids and estimated distinct contents."""
    return (
        tracking.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("dates"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("create_time", rsd).alias("approx_ids"),
            F.approx_count_distinct(content_hash(EVENT_CONTENT_COLUMNS), rsd).alias("approx_contents"),
        )
    )


def approx_arrival_lag_quantiles(tracking: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event date: rows, lag percentiles (seconds from event time to arrival) and the exact worst lag."""
    lag = (F.unix_micros(uuid_time("create_time")) - F.unix_micros("ts")) / F.lit(1e6)
    rows = tracking.where(F.col("ts").isNotNull()).select(utc_date("ts").alias("dates"), lag.alias("lag"))
    q = F.percentile_approx("lag", LAG_QUANTILES, accuracy)
    agg = rows.groupBy("dates").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag").alias("max_lag"))
    names = ["p50", "p90", "p99", "p999"]
    return agg.select("dates", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_lag")


def heavy_hitter_jobs(tracking: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` jobs with the most clicks and their share of all clicks.

    Counting per job is one pass with map-side partial counts, so the counts
    are exact and within any error a sketch would allow; only the per-job
    counts are shuffled, and the top ``k`` is taken per partition before the
    final merge.
    """
    clicks = tracking.where(F.col("job_id").isNotNull() & (F.col("custom_track") == F.lit("click")))
    per_job = clicks.groupBy("job_id").agg(F.count(F.lit(1)).alias("approx_clicks"))
    total = clicks.agg(F.count(F.lit(1)).alias("_n"))
    top = per_job.orderBy(F.col("approx_clicks").desc(), F.col("job_id").asc()).limit(k)
    ranked = top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "job_id",
        "approx_clicks",
        (F.col("approx_clicks") / F.col("_n")).alias("share"),
    )
    return ranked


def _rank_window():
    from pyspark.sql import Window

    # Over at most ``k`` rows left after the limit.
    return Window.orderBy(F.col("approx_clicks").desc(), F.col("job_id").asc())


HEAVY_HITTER_JOBS_SQL = """
WITH c AS (SELECT job_id, CAST(count(*) AS BIGINT) AS approx_clicks FROM tracking
           WHERE job_id IS NOT NULL AND custom_track = 'click' GROUP BY job_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY approx_clicks DESC, job_id) AS INTEGER) AS rank, job_id, approx_clicks,
             approx_clicks / (SELECT count(*) FROM tracking WHERE job_id IS NOT NULL AND custom_track = 'click') AS share FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def sample_mask(fraction: float, seed: int, key: str = "create_time") -> Column:
    """True for rows drawn into a Bernoulli sample of ``fraction``, decided by a seeded hash of ``key``."""
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_funnel_estimate(tracking: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per date and stage: events in a seeded sample and the count scaled up by ``1 / fraction``."""
    sample = tracking.where(sample_mask(fraction, seed))
    s = stage_events(sample).where(F.col("dates").isNotNull())
    return s.groupBy("dates", F.col("custom_track").alias("stage")).agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "estimate", F.col("sampled") / F.lit(fraction)
    )


def exact_daily_stage_counts(tracking: DataFrame) -> DataFrame:
    """Exact per-date stage counts, the quantity the sampled estimate approximates."""
    s = tracking.where(F.col("job_id").isNotNull() & is_stage("custom_track") & F.col("ts").isNotNull())
    return s.groupBy(utc_date("ts").alias("dates"), F.col("custom_track").alias("stage")).agg(F.count(F.lit(1)).alias("true"))


def run_approx_distinct_jobs_per_publisher_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_jobs_per_publisher_day(read_table(spark, data_dir, "tracking"))


def run_approx_distinct_events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_events_per_day(read_table(spark, data_dir, "tracking"))


def run_approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_arrival_lag_quantiles(read_table(spark, data_dir, "tracking"))


def run_heavy_hitter_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_jobs(read_table(spark, data_dir, "tracking"))


def run_sampled_funnel_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_funnel_estimate(read_table(spark, data_dir, "tracking"))
