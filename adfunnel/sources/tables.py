"""Batch reads of the input tables from Parquet, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLE_SCHEMAS
from ..operators.watermarks import mark_literal


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables (tracking, job, messages, api_responses) from Parquet."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_tracking_since(tracking: DataFrame, mark) -> DataFrame:
    """Events with ``ts >= mark`` and no upper bound; a bare comparison the scan can push down."""
    return tracking.where(F.col("ts") >= mark_literal(mark))
