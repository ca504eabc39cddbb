"""Repairs of a stored fact and of the job dimension it is joined with.

The change-capture load only appends, so a load that ran twice leaves every row
twice. ``repair_fact`` keeps one row of each set of repeats and replaces the
stored dates; ``migrate_fact`` goes on to one row per grain, which reports can
add up. ``complete_job_dimension`` gives every event's job a dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import round_avg_bid
from ..operators.funnel import COUNT_COLUMNS, MEASURES
from ..schemas import FACT_COLUMNS, GRAIN, SOURCE_NAME, WAREHOUSE_FACT_COLUMNS, WAREHOUSE_FACT_SCHEMA
from ..session import run_folder
from ..sources.tables import read_table
from ..sources.warehouse import append_fact, fact_table, read_fact, replace_fact_dates

CONTENT = GRAIN + MEASURES + COUNT_COLUMNS


def dedup_by_measures(fact: DataFrame) -> DataFrame:
    """One row per grain and measures: the repeat that was loaded last, with all its stored values."""
    rest = ["latest_modified_time", "row_id", "sources", "company_id"]
    kept = fact.groupBy(*CONTENT).agg(F.max(F.struct(*rest)).alias("_k"))
    return kept.select(*CONTENT, "_k.*").select(*WAREHOUSE_FACT_COLUMNS)


def removed_repeats(fact: DataFrame, repaired: DataFrame) -> DataFrame:
    """Rows of ``fact`` that ``repaired`` lacks, each with the ``kept_row_id`` that stands for it."""
    kept = repaired.select(F.col("row_id").alias("kept_row_id"), *[F.col(c).alias(f"_{c}") for c in CONTENT])
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTENT]
    return fact.join(kept, alike).where("row_id <> kept_row_id").select(*WAREHOUSE_FACT_COLUMNS, "kept_row_id")


def repair_fact(spark: SparkSession, fact_path: str, removed_path: str) -> DataFrame:
    """Replace the stored fact by its rows without repeats; the removed rows are listed at ``removed_path``.

    Every stored date keeps at least one row, so replacing the dates present in
    the result replaces the whole table. Running it again changes nothing.
    """
    work = f"{run_folder(spark, 'repair')}/fact"
    table = fact_table(spark, fact_path)
    fact = table.read()
    dedup_by_measures(fact).write.parquet(work)
    repaired = spark.read.schema(WAREHOUSE_FACT_SCHEMA).parquet(work)
    removed_repeats(fact, repaired).write.mode("append").parquet(removed_path)
    replace_fact_dates(repaired, fact_path)
    return table.read()


def fact_by_grain(fact: DataFrame) -> DataFrame:
    """Fact rows without repeats added up to one row per grain; bid and spend come from rows with clicks."""
    company = F.when(F.col("company_id").isNotNull(), F.struct("latest_modified_time", "row_id", "company_id"))
    rows = fact.groupBy(*GRAIN).agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        F.coalesce(F.sum(F.when(F.col("clicks") > 0, F.col("spend_hour"))), F.lit(0)).alias("spend_hour"),
        F.max("latest_modified_time").alias("latest_modified_time"),
        F.max(company).alias("_company"),
    )
    return rows.withColumns(
        {
            "bid_set": F.coalesce(round_avg_bid("spend_hour", "clicks"), F.lit(0.0)),
            "sources": F.lit(SOURCE_NAME),
            "company_id": F.col("_company.company_id"),
        }
    ).select(*FACT_COLUMNS)


def _totals(fact: DataFrame) -> list[int]:
    return [n or 0 for n in fact.agg(*[F.sum(c) for c in COUNT_COLUMNS]).first()]


def migrate_fact(spark: SparkSession, fact_path: str, removed_path: str) -> DataFrame:
    """Repair the stored fact, then replace it by one row per grain once the counts add up to the same totals."""
    repaired = repair_fact(spark, fact_path, removed_path)
    work = f"{run_folder(spark, 'migrate')}/fact"
    append_fact(fact_by_grain(repaired), work)
    by_grain = read_fact(spark, work)
    before, after = _totals(repaired), _totals(by_grain)
    if before != after:
        raise ValueError(f"counts changed from {before} to {after}; the stored fact is left as it was")
    replace_fact_dates(by_grain, fact_path)
    return read_fact(spark, fact_path)


def complete_job_dimension(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """The job dimension with a row for every job that events name, and missing campaigns and groups filled.

    A missing value becomes the commonest one among the job's events, the
    smaller of equally common ones.
    """
    events = tracking.where("job_id is not null").groupBy("job_id", "campaign_id", "group_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
    kinds = ["campaign_id", "group_id"]
    values = events.select("job_id", "n", "first_ts", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds])).alias("v"))
    counted = values.groupBy("job_id", "v").agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"))
    common = lambda kind: F.max(F.when((F.col("v.kind") == kind) & F.col("v.value").isNotNull(), F.struct("n", (-F.col("v.value").cast("long")).alias("least"), F.col("v.value").alias("value"))))
    seen = counted.groupBy(F.col("job_id").cast("long").alias("_job")).agg(*[common(k).alias(f"_{k}") for k in kinds], F.min("first_ts").alias("_first"))
    known = job.withColumn("_known", F.lit(True))
    inferred = F.col("_known").isNull()
    return known.join(seen, known["id"] == seen["_job"], "full").select(
        F.coalesce("id", "_job").alias("id"),
        "company_id",
        *[F.coalesce(k, F.col(f"_{k}.value")).alias(k) for k in reversed(kinds)],
        "title",
        F.when(inferred, F.col("_first")).otherwise(F.col("created_at")).alias("created_at"),
        inferred.alias("inferred"),
    )


def _loaded_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = run_folder(spark, name)
    append_fact(read_table(spark, data_dir, "warehouse_fact"), f"{folder}/fact")
    return folder


def run_fact_dedup_by_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the warehouse fact after its repair."""
    folder = _loaded_copy(spark, data_dir, "fact_dedup_by_measures")
    return repair_fact(spark, f"{folder}/fact", f"{folder}/removed")


def run_migrate_fact_to_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the warehouse fact after its move to one row per grain."""
    folder = _loaded_copy(spark, data_dir, "migrate_fact_to_grain")
    return migrate_fact(spark, f"{folder}/fact", f"{folder}/removed")


def run_complete_job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_job_dimension(read_table(spark, data_dir, "tracking"), read_table(spark, data_dir, "job"))


FACT_DEDUP_BY_MEASURES_SQL = f"""
SELECT {', '.join(WAREHOUSE_FACT_COLUMNS)} FROM warehouse_fact
QUALIFY row_number() OVER (PARTITION BY {', '.join(CONTENT)} ORDER BY latest_modified_time DESC, row_id DESC) = 1
"""

MIGRATE_FACT_TO_GRAIN_SQL = f"""
WITH d AS ({FACT_DEDUP_BY_MEASURES_SQL}),
g AS (
  SELECT {', '.join(GRAIN)}, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in COUNT_COLUMNS)},
         CAST(coalesce(sum(spend_hour) FILTER (WHERE clicks > 0), 0) AS BIGINT) AS spend_hour,
         max(latest_modified_time) AS latest_modified_time,
         arg_max(company_id, (latest_modified_time, row_id)) FILTER (WHERE company_id IS NOT NULL) AS company_id
  FROM d GROUP BY {', '.join(GRAIN)}
)
SELECT {', '.join(GRAIN)},
       CASE WHEN clicks > 0 THEN sign(spend_hour) * floor((200 * abs(spend_hour) + clicks) / (2 * clicks)) / 100 ELSE 0.0 END AS bid_set,
       spend_hour, {', '.join(COUNT_COLUMNS)}, 'Cassandra' AS sources, latest_modified_time, company_id
FROM g
"""

COMPLETE_JOB_DIMENSION_SQL = """
WITH c AS (
  SELECT job_id, campaign_id FROM tracking WHERE campaign_id IS NOT NULL GROUP BY job_id, campaign_id
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, campaign_id) = 1
),
g AS (
  SELECT job_id, group_id FROM tracking WHERE group_id IS NOT NULL GROUP BY job_id, group_id
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, group_id) = 1
),
unknown AS (
  SELECT job_id, min(ts) AS first_ts FROM tracking WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job) GROUP BY job_id
),
jobs AS (
  SELECT id, company_id, group_id, campaign_id, title, created_at, false AS inferred FROM job
  UNION ALL SELECT job_id, NULL, NULL, NULL, NULL, first_ts, true FROM unknown
)
SELECT id, company_id, coalesce(jobs.group_id, g.group_id) AS group_id, coalesce(jobs.campaign_id, c.campaign_id) AS campaign_id,
       title, created_at, inferred
FROM jobs LEFT JOIN c ON c.job_id = id LEFT JOIN g ON g.job_id = id
"""
