"""Column domains, time-based ids and seeded synthetic events.

The generator draws each of six columns independently and uniformly from
that column's distinct values in the event store (NULL included), as a
stand-in event stream for load tests. Draws come from a seeded hash of the row
number and column name, so the same size, seed and start time give the same
rows however the work is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeuuid import time_uuid
from ..operators.ranking import global_row_number
from ..operators.watermarks import mark_literal, read_mark
from ..session import run_folder
from ..sources.tables import read_table

# The columns the generator draws, and the value a drawn NULL becomes.
DRAWN_COLUMNS = {
    "job_id": 0,
    "custom_track": "0",
    "bid": 0,
    "campaign_id": 0,
    "group_id": 0,
    "publisher_id": 0,
}


def column_domains(tracking: DataFrame) -> DataFrame:
    """Per drawn column and distinct value (as text, NULL kept): the number of rows, from one scan."""
    as_text = tracking.select(*[F.col(c).cast("string").alias(c) for c in DRAWN_COLUMNS])
    long = as_text.unpivot([], list(DRAWN_COLUMNS), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


COLUMN_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM tracking GROUP BY {c}"
    for c in DRAWN_COLUMNS
)


def numbered_domains(domains: DataFrame) -> DataFrame:
    """Each column's values numbered 0.. with NULL first, and the domain size.

    All values are numbered together in ranges; a column's own numbers start at its first.
    """
    numbered = global_row_number(domains.select("column_name", "value"), [F.col("column_name"), F.col("value").asc_nulls_first()], "n")
    columns = numbered.groupBy("column_name").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
    return numbered.join(columns, "column_name").select("column_name", "value", (F.col("n") - F.col("first")).alias("idx"), "size")


def synthesize_events(tracking: DataFrame, n: int, seed: int, start) -> DataFrame:
    """``n`` events drawn column by column from the store's domains, with ids and times from ``start``."""
    spark = tracking.sparkSession
    domains = numbered_domains(column_domains(tracking))
    sizes = {r["column_name"]: r["size"] for r in domains.select("column_name", "size").distinct().collect()}
    t0 = mark_literal(start)
    rows = spark.range(n).withColumnRenamed("id", "_row")
    for c, fill in DRAWN_COLUMNS.items():
        idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(c), F.col("_row")), F.lit(sizes.get(c, 1)))
        rows = rows.withColumn(f"_i_{c}", idx)
        d = domains.where(F.col("column_name") == c).select(F.col("idx").alias(f"_i_{c}"), F.col("value").alias(f"_v_{c}"))
        rows = rows.join(d, f"_i_{c}", "left")
        typed = F.col(f"_v_{c}") if c == "custom_track" else F.col(f"_v_{c}").cast("int")
        rows = rows.withColumn(c, F.coalesce(typed, F.lit(fill)))
    ts = F.timestamp_micros(F.unix_micros(t0) + F.col("_row"))
    return rows.select(
        time_uuid(ts, F.col("_row")).alias("create_time"), ts.alias("ts"), *list(DRAWN_COLUMNS)
    ).select("create_time", "ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")


def assign_time_uuid(tracking: DataFrame) -> DataFrame:
    """A deterministic time-based id for every event with a time, numbered by (ts, create_time)."""
    timed = tracking.where(F.col("ts").isNotNull()).select("create_time", "ts")
    numbered = global_row_number(timed, [F.col("ts"), F.col("create_time")], name="_n")
    return numbered.select("create_time", time_uuid("ts", F.col("_n")).alias("new_id"))


def run_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_domains(read_table(spark, data_dir, "tracking"))


def run_assign_time_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_time_uuid(read_table(spark, data_dir, "tracking"))


def run_synthesize_events(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many stand-in events as the store holds, starting at its latest event time, appended to a new event table."""
    tracking = read_table(spark, data_dir, "tracking")
    start = read_mark(tracking, F.max("ts")) or dt.datetime(1970, 1, 1)
    folder = run_folder(spark, "synthesize_events")
    synthesize_events(tracking, tracking.count(), seed, start).write.mode("append").parquet(f"{folder}/tracking")
    return spark.read.parquet(f"{folder}/tracking")
