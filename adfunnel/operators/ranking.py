"""Exact top-k per group without putting a whole group in one task.

A plain ``row_number()`` window partitioned by the group sorts every member of
a group in one task. Here each group is first split into hash buckets of one
of the ranked keys; each bucket keeps its own top ``k`` and only those
candidates (at most ``k`` per bucket) are ranked again per group. The result is
the same as the single window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    split_col: str,
    buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break ties)."""
    bucket = F.pmod(F.xxhash64(F.col(split_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k).drop("_local_rank")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).where(F.col(rank_name) <= k)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number every row 0, 1, 2, ... by ``order`` without one task sorting all rows.

    Sampled splitters over all of ``order`` deal the rows to sorted ranges, so many
    rows that agree in the leading column are still shared out. The ranges are stored
    with each row's place in its range; a range's first number is the count of the
    rows in the ranges before it. Rows that agree in all of ``order`` are numbered in
    any order.
    """
    spark = df.sparkSession
    path = run_folder(spark, "numbered")
    # The id of a row in its task is its place, below the bits that hold the task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_range"), place.alias("_place")).write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range.
    starts = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start"))
    return placed.join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_place")).alias(name))
