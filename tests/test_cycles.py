"""Whole-history cycle computations equal running the cycles one by one."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.time_buckets import MICROS_PER_DAY
from adfunnel.functions.timeuuid import uuid_time
from adfunnel.plans import cycles
from adfunnel.plans.loads import build_fact, incremental_cycle
from adfunnel.sources.tables import read_table
from adfunnel.sources.warehouse import read_fact_or_empty

from .compare import data_dir

STEP = 2 * MICROS_PER_DAY


def same(a, b):
    assert a.exceptAll(b).count() == 0, a.exceptAll(b).limit(5).collect()
    assert b.exceptAll(a).count() == 0, b.exceptAll(a).limit(5).collect()


def _arrived(tracking, upto_us):
    return tracking.where(F.unix_micros(uuid_time("create_time")) <= F.lit(upto_us))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark):
    folder = data_dir(request.param)
    return read_table(spark, folder, "tracking"), read_table(spark, folder, "job")


def test_change_capture_equals_loop(spark, tables):
    tracking, job = tables
    first, n = cycles.hourly_cycle_grid(tracking, STEP)
    fact = tempfile.mkdtemp(prefix="cdc-") + "/fact"
    appended = None
    for i in range(n):
        rows, result = incremental_cycle(_arrived(tracking, first + i * STEP), job, fact)
        if result.loaded:
            part = rows.cache()
            part.count()
            appended = part if appended is None else appended.unionByName(part)
    got = cycles.change_capture_cycles(tracking, job, first, n, STEP)
    same(got, appended)


def test_recompute_equals_loop(spark, tables):
    tracking, job = tables
    first, n = cycles.hourly_cycle_grid(tracking, STEP)
    fact = tempfile.mkdtemp(prefix="recompute-") + "/fact"
    mark = None
    for i in range(n):
        mark = cycles.recompute_cycle(_arrived(tracking, first + i * STEP), job, fact, mark, dt.timedelta(days=1))
    got = cycles.incremental_recompute(tracking, job, first, n, MICROS_PER_DAY, STEP)
    same(got, read_fact_or_empty(spark, fact))


def test_backfill_equals_full_load_and_resumes(spark, tables):
    tracking, job = tables
    root = tempfile.mkdtemp(prefix="backfill-")
    got = cycles.daily_backfill(tracking, job, f"{root}/fact", f"{root}/done")
    want = build_fact(tracking, job).where(F.col("dates").isNotNull())
    same(got, want)
    again = cycles.daily_backfill(tracking, job, f"{root}/fact", f"{root}/done")
    same(again, want)


def test_loads_do_not_depend_on_the_process_zone(spark, monkeypatch):
    import time

    from adfunnel.plans import loads

    def rows():
        return sorted(map(str, loads.run_incremental_load(spark, data_dir("sf0.001")).withColumn("latest_modified_time", F.unix_micros("latest_modified_time")).collect()))

    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    expected = rows()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert rows() == expected
    finally:
        monkeypatch.undo()
        time.tzset()
