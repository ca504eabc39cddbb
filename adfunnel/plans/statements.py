"""Weekly statements of the clicks that companies pay for.

A click is charged once however often a client retried it, in the week in which
it arrived. Later events therefore never change a week that has been issued.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time_buckets import MICROS_PER_DAY, utc_date
from ..functions.timeuuid import uuid_time
from ..operators.funnel import company_lookup
from ..session import run_folder
from ..sources.tables import read_table
from .quality import DEDUP_EVENTS_SQL, dedup_events, uuid_time_sql

COLUMNS = ["company_id", "week_start", "clicks", "amount", "late_clicks", "late_amount"]
LINE_SCHEMA = "company_id int, week_start date, clicks bigint, amount bigint, late_clicks bigint, late_amount bigint"


def weekly_company_statement(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Charged clicks per company and week of arrival, and the part whose event time lies before the week."""
    # The filter is on content columns, so it may go before the de-duplication.
    clicks = dedup_events(tracking.where("job_id is not null and custom_track = 'click'"))
    arrived = utc_date(uuid_time("create_time"))
    clicks = clicks.select("job_id", "ts", F.coalesce("bid", F.lit(0)).alias("bid"), F.date_sub(arrived, F.weekday(arrived)).alias("week_start"))
    late = F.coalesce(F.unix_micros("ts") < F.unix_date("week_start").cast("long") * MICROS_PER_DAY, F.lit(False))
    per_job = clicks.groupBy("job_id", "week_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum("bid").alias("amount"),
        F.count_if(late).alias("late_clicks"),
        F.sum(F.when(late, F.col("bid")).otherwise(0)).alias("late_amount"),
    )
    companies = company_lookup(job)
    lines = per_job.join(companies, per_job["job_id"] == companies["_job_key"], "left")
    return lines.groupBy("company_id", "week_start").agg(*[F.sum(c).alias(c) for c in COLUMNS[2:]])


def issue_statements(tracking: DataFrame, job: DataFrame, path: str, before: dt.date | None = None) -> DataFrame:
    """Add the weeks not yet issued to the statements at ``path`` and return them all.

    Only weeks that end by ``before`` are issued; without it, all are, the
    current one included. Weeks already issued stay as they are.
    """
    spark = tracking.sparkSession
    lines = weekly_company_statement(tracking, job)
    if before is not None:
        lines = lines.where(F.date_add("week_start", 7) <= F.lit(before))
    try:
        issued = spark.read.schema(LINE_SCHEMA).parquet(path).select("week_start").distinct()
        lines = lines.join(issued, "week_start", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    lines.select(*COLUMNS).write.mode("append").parquet(path)
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def run_weekly_company_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of all weeks, issued into a new table."""
    path = f"{run_folder(spark, 'weekly_company_statement')}/statements"
    return issue_statements(read_table(spark, data_dir, "tracking"), read_table(spark, data_dir, "job"), path)


WEEKLY_COMPANY_STATEMENT_SQL = f"""
WITH c AS (
  SELECT job_id, coalesce(bid, 0) AS bid, timezone('UTC', ts) AS ts,
         CAST(date_trunc('week', {uuid_time_sql('create_time')}) AS DATE) AS week_start
  FROM ({DEDUP_EVENTS_SQL}) WHERE job_id IS NOT NULL AND custom_track = 'click'
)
SELECT company_id, week_start, CAST(count(*) AS BIGINT) AS clicks, CAST(sum(bid) AS BIGINT) AS amount,
       CAST(count(*) FILTER (WHERE c.ts < week_start) AS BIGINT) AS late_clicks,
       CAST(coalesce(sum(bid) FILTER (WHERE c.ts < week_start), 0) AS BIGINT) AS late_amount
FROM c LEFT JOIN job ON id = job_id GROUP BY company_id, week_start
"""
