"""The hourly funnel: per-stage metrics, the stage merge, lineage and company.

Each stage's rows are grouped by the grain into a mean bid (``bid_set``), a
spend (``spend_hour``) and a count. Stage results that agree on the grain and
on both measures share one fact row; otherwise each stage gets its own row.
That merge is a full outer join on eight keys, which :func:`merge_by_measures`
computes as a second grouping instead: one scan, two shuffles, no join.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_avg_bid
from ..schemas import FACT_COLUMNS, GRAIN, SOURCE_NAME, STAGE_COUNT_COLUMNS, STAGES

MEASURES = ["bid_set", "spend_hour"]
COUNT_COLUMNS = [STAGE_COUNT_COLUMNS[s] for s in STAGES]


def hourly_stage_metrics(stage_rows: DataFrame) -> DataFrame:
    """One row per stage and grain: ``bid_set``, ``spend_hour`` and ``events``.

    ``stage_rows`` are clean events of the four stages (see
    :func:`adfunnel.operators.cleaning.stage_events`).
    """
    return (
        stage_rows.groupBy(F.col("custom_track").alias("stage"), *GRAIN)
        .agg(F.sum("bid").alias("_bid_sum"), F.count(F.lit(1)).alias("events"))
        .select(
            "stage",
            *GRAIN,
            round_avg_bid("_bid_sum", "events").alias("bid_set"),
            F.col("_bid_sum").cast("long").alias("spend_hour"),
            "events",
        )
    )


def tag_source(df: DataFrame, name: str = SOURCE_NAME) -> DataFrame:
    return df.withColumn("sources", F.lit(name))


def stamp_watermark(df: DataFrame, mark: Column) -> DataFrame:
    """Add ``latest_modified_time``; ``mark`` is a literal or a scalar subquery."""
    return df.withColumn("latest_modified_time", mark.cast("timestamp"))


def merge_by_measures(metrics: DataFrame) -> DataFrame:
    """Stage metrics to funnel rows: one row per grain, ``bid_set`` and ``spend_hour``.

    Rows without a time never share: a join never matches NULL keys, so each
    stage keeps its own row there.
    """
    solo = F.when(F.col("dates").isNull(), F.col("stage"))
    counts = [
        F.coalesce(F.sum(F.when(F.col("stage") == F.lit(s), F.col("events"))), F.lit(0)).cast("long").alias(STAGE_COUNT_COLUMNS[s])
        for s in STAGES
    ]
    return metrics.groupBy(*GRAIN, *MEASURES, solo.alias("_solo")).agg(*counts).drop("_solo")


def merge_by_grain(stage_rows: DataFrame) -> DataFrame:
    """One row per grain; ``bid_set`` and ``spend_hour`` from its clicks (0 without)."""
    is_click = F.col("custom_track") == F.lit("click")
    counts = [F.count_if(F.col("custom_track") == F.lit(s)).alias(STAGE_COUNT_COLUMNS[s]) for s in STAGES]
    agg = stage_rows.groupBy(*GRAIN).agg(F.sum(F.when(is_click, F.col("bid"))).alias("_click_bid"), *counts)
    return agg.select(
        *GRAIN,
        F.coalesce(round_avg_bid("_click_bid", "clicks"), F.lit(0.0)).alias("bid_set"),
        F.coalesce(F.col("_click_bid"), F.lit(0)).cast("long").alias("spend_hour"),
        *COUNT_COLUMNS,
    )


def company_lookup(job: DataFrame) -> DataFrame:
    """``job`` reduced to the join key and ``company_id``; ``id`` must be unique."""
    return job.select(F.col("id").alias("_job_key"), "company_id").where(F.col("_job_key").isNotNull())


def enrich_company(fact: DataFrame, job: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left join on ``job_id``; unknown jobs keep a NULL company.

    Only ``company_id`` is taken from the dimension, so the event's campaign
    and group win. With ``broadcast=None`` the planner chooses from the
    dimension's estimated size (and adaptive execution from its measured
    size); ``True`` forces a broadcast for a dimension known to be small.
    """
    companies = company_lookup(job)
    if broadcast:
        companies = F.broadcast(companies)
    joined = fact.join(companies, fact["job_id"] == companies["_job_key"], "left")
    return joined.drop("_job_key")


def finish_fact(funnel: DataFrame, job: DataFrame, mark: Column, broadcast: bool | None = None) -> DataFrame:
    """Source tag, mark and company, in the fact's column order."""
    return (
        funnel.transform(tag_source)
        .transform(lambda d: stamp_watermark(d, mark))
        .transform(lambda d: enrich_company(d, job, broadcast))
        .select(*FACT_COLUMNS)
    )


def hourly_funnel(stage_rows: DataFrame, merge: str = "by_measures") -> DataFrame:
    """Stage rows to funnel rows (grain, measures, four counts)."""
    if merge == "by_measures":
        return merge_by_measures(hourly_stage_metrics(stage_rows))
    if merge == "by_grain":
        return merge_by_grain(stage_rows)
    raise ValueError(f"unknown merge {merge!r}; use 'by_measures' or 'by_grain'")
