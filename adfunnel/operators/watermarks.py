"""High-water marks of the event store and the warehouse, and the load gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time_buckets import whole_second
from ..schemas import EMPTY_WAREHOUSE_MARK


def source_watermark(tracking: DataFrame) -> DataFrame:
    """One row: the latest event time over every stored event, and it cut to seconds."""
    return tracking.agg(F.max("ts").alias("latest_ts")).select("latest_ts", whole_second("latest_ts").alias("latest_second"))


def utc_timestamp_literal(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text read as UTC, whatever the session time zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def read_mark(df: DataFrame, mark: Column) -> dt.datetime | None:
    """An aggregated time as a datetime in UTC, whatever the zone of the Python process; None if there is none."""
    micros = df.agg(F.unix_micros(mark)).first()[0]
    return None if micros is None else utc_moment(micros)


def utc_moment(micros: int) -> dt.datetime:
    """Epoch microseconds as a datetime in UTC."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def mark_literal(mark) -> Column:
    """A mark given as text, datetime or column, as a timestamp column."""
    if isinstance(mark, Column):
        return mark.cast("timestamp")
    if isinstance(mark, dt.datetime):
        if mark.tzinfo is None:
            mark = mark.replace(tzinfo=dt.timezone.utc)
        return utc_timestamp_literal(mark.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" "))
    return utc_timestamp_literal(str(mark))


def has_new_data(tracking: DataFrame, warehouse_mark=EMPTY_WAREHOUSE_MARK) -> DataFrame:
    """One row: source mark, warehouse mark (both whole seconds) and whether the first is later."""
    spark = tracking.sparkSession
    source = source_watermark(tracking).select("latest_second").scalar()
    wm = whole_second(mark_literal(warehouse_mark))
    return spark.range(1).select(
        source.alias("source_mark"),
        wm.alias("warehouse_mark"),
        F.coalesce(source > wm, F.lit(False)).alias("has_new"),
    )
