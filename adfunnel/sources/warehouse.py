"""The warehouse fact table.

The fact is stored as parts by date with a log of the live ones, see
:mod:`adfunnel.sources.parts`: an append adds parts, and a recompute puts new parts
in the place of all those of its dates in one step, so a reader sees the old fact
or the new one. Read it with :func:`read_fact`. For a relational warehouse use
Spark's JDBC source on the result of a load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FACT_COLUMNS, FACT_SCHEMA, WAREHOUSE_FACT_SCHEMA
from .parts import PartTable

#: What stands for the date of rows without one.
NO_DATE = "none"


def fact_table(spark: SparkSession, path: str) -> PartTable:
    """The stored fact, with the warehouse's ``row_id``, which is null in rows that never had one."""
    date = F.coalesce(F.col("dates").cast("string"), F.lit(NO_DATE))
    return PartTable(spark, path.rstrip("/"), WAREHOUSE_FACT_SCHEMA, date, ["hours", "job_id"], stats={"mark_us": F.max(F.unix_micros("latest_modified_time"))})


def _with_row_id(fact: DataFrame) -> DataFrame:
    return fact if "row_id" in fact.columns else fact.withColumn("row_id", F.lit(None).cast("long"))


def append_fact(fact: DataFrame, path: str) -> None:
    """Append fact rows to the table at ``path``."""
    fact_table(fact.sparkSession, path).add(_with_row_id(fact))


def replace_fact_dates(fact: DataFrame, path: str, dates: Iterable[str] | None = None) -> None:
    """Put ``fact`` in the place of all stored rows of its dates; other dates are untouched.

    ``dates`` names the dates to replace (``yyyy-MM-dd``, or ``NO_DATE``); one without
    rows in ``fact`` is empty afterwards.
    """
    fact_table(fact.sparkSession, path).add(_with_row_id(fact), replace=dates, replace_added=True)


def read_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The fact table at ``path`` in the fact's column order, or None when it does not exist."""
    table = fact_table(spark, path)
    entry = table.state()
    return None if entry is None else table.read(entry["parts"]).select(*FACT_COLUMNS)


def read_fact_or_empty(spark: SparkSession, path: str) -> DataFrame:
    df = read_fact(spark, path)
    return df if df is not None else spark.createDataFrame([], FACT_SCHEMA)
