"""Joining rows whose keys are very uneven with a table that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys the sketch follows for each heavy key it may report; more make its counts sharper.
FOLLOWED_PER_KEY = 8


def heavy_keys(rows: DataFrame, key: str, tasks: int) -> list:
    """Keys that a frequency sketch finds to fill more than a quarter of one task of ``tasks`` equal ones.

    There are at most ``4 * tasks`` of them.
    """
    most = 4 * tasks
    sketch = F.expr(f"approx_top_k({key}, {most}, {most * FOLLOWED_PER_KEY})")
    found, total = rows.where(F.col(key).isNotNull()).agg(sketch, F.count(F.lit(1))).first()
    return [k["item"] for k in found or [] if k["count"] * most > total]


def join_per_key(rows: DataFrame, table: DataFrame, key: str, table_key: str, spread: list[str]) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``; no task of the join gets all rows of a common key.

    Common keys are looked up in a broadcast of their own few table rows. Their rows,
    and those without a key, then take part in the join of the others under keys that
    match nothing and are dealt evenly by a hash of the columns ``spread``.
    ``table`` has at most one row per key; its columns other than ``table_key`` are
    added to ``rows``, null where there is none.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = [c for c in table.columns if c != table_key]
    key_type = rows.schema[key].dataType.simpleString()
    common = spark.createDataFrame([(k,) for k in heavy_keys(rows, key, tasks)], f"_heavy {key_type}")
    looked_up = common.join(table, common["_heavy"] == table[table_key], "left").select("_heavy", *[F.col(c).alias(f"_heavy_{c}") for c in values])
    flagged = rows.join(F.broadcast(looked_up), rows[key] == looked_up["_heavy"], "left")
    table_type = table.schema[table_key].dataType
    same_type = F.col(key).try_cast(table_type)
    alone = F.col("_heavy").isNotNull() | same_type.isNull()
    deal = F.when(alone, 1 + F.pmod(F.xxhash64(*spread), F.lit(64 * tasks))).otherwise(F.lit(0))
    dealt = flagged.withColumn("_key", F.coalesce(same_type, F.lit(0).cast(table_type))).withColumn("_deal", F.xxhash64("_key", deal))
    # A plain 0 in place of the hash would be folded away, and the join dealt by the key alone.
    light = table.select(F.col(table_key).alias("_light"), F.xxhash64(table_key, F.lit(0).cast("long")).alias("_light_deal"), *[F.col(c).alias(f"_light_{c}") for c in values])
    joined = dealt.join(light, (F.col("_key") == F.col("_light")) & (F.col("_deal") == F.col("_light_deal")), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.coalesce(f"_heavy_{c}", f"_light_{c}").alias(c) for c in values])
