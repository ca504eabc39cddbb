"""Sketch estimates within their error bounds; domains, generated events and time ids."""

import datetime as dt
import math
import uuid

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adfunnel.functions.timeuuid import time_uuid
from adfunnel.operators.ranking import global_row_number
from adfunnel.plans import estimates, synth
from adfunnel.sources.tables import read_table

from .compare import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_distinct_jobs_within_bounds(spark, folder):
    got = estimates.run_approx_distinct_jobs_per_publisher_day(spark, folder).toPandas()
    s = estimates.stage_events(read_table(spark, folder, "tracking")).where(F.col("dates").isNotNull())
    exact = s.groupBy("publisher_id", "dates").agg(F.count_distinct("job_id").alias("x"), F.count("*").alias("n")).toPandas()
    m = got.merge(exact, on=["publisher_id", "dates"], how="outer")
    assert m["approx_jobs"].notna().all() and m["x"].notna().all()
    assert (m["events"] == m["n"]).all()
    small = m["x"] <= 100
    assert ((m["approx_jobs"] - m["x"]).abs()[small] <= 2).all()
    assert ((m["approx_jobs"] - m["x"]).abs()[~small] <= 0.08 * m["x"][~small]).all()


def test_distinct_events_within_bounds(spark, folder):
    got = estimates.run_approx_distinct_events_per_day(spark, folder).toPandas()
    t = read_table(spark, folder, "tracking").where(F.col("ts").isNotNull())
    content = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in estimates.EVENT_CONTENT_COLUMNS])
    exact = t.groupBy(estimates.utc_date("ts").alias("dates")).agg(
        F.count("*").alias("n"), F.count_distinct("create_time").alias("ids"), F.count_distinct(content).alias("contents")
    ).toPandas()
    m = got.merge(exact, on="dates")
    assert len(m) == len(got) == len(exact)
    assert (m["rows"] == m["n"]).all()
    assert ((m["approx_ids"] - m["ids"]).abs() <= 0.05 * m["ids"]).all()
    assert ((m["approx_contents"] - m["contents"]).abs() <= 0.05 * m["contents"]).all()


def test_heavy_hitters_match_sql(spark, folder):
    assert_same_rows(estimates.run_heavy_hitter_jobs(spark, folder), estimates.HEAVY_HITTER_JOBS_SQL, folder)


def test_sampled_estimate_bound_and_determinism(spark, folder):
    tracking = read_table(spark, folder, "tracking")
    f = 0.2
    a = estimates.sampled_funnel_estimate(tracking, f, seed=7)
    b = estimates.sampled_funnel_estimate(tracking.repartition(5), f, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m = a.join(estimates.exact_daily_stage_counts(tracking), ["dates", "stage"]).toPandas()
    assert len(m) == a.count()
    bound = 4 * (m["true"] * (1 - f) / f).apply(math.sqrt) + 1 / f
    assert ((m["estimate"] - m["true"]).abs() <= bound).all()


def test_column_domains_match_sql(spark, folder):
    assert_same_rows(synth.run_column_domains(spark, folder), synth.COLUMN_DOMAINS_SQL, folder)


def test_synthesized_events(spark, folder):
    tracking = read_table(spark, folder, "tracking")
    start = dt.datetime(2024, 1, 1, 10)
    n = 3000
    a = synth.synthesize_events(tracking, n, 5, start)
    b = synth.synthesize_events(tracking.repartition(3), n, 5, start)
    pa = a.toPandas()
    assert len(pa) == n and pa["create_time"].is_unique
    assert a.exceptAll(b).count() == 0
    assert pa["ts"].min() >= pd.Timestamp(start) and pa["ts"].max() <= pd.Timestamp(start) + pd.Timedelta(microseconds=n)
    domains = synth.column_domains(tracking).toPandas()
    for c, fill in synth.DRAWN_COLUMNS.items():
        dom = domains[domains["column_name"] == c]["value"].tolist()
        allowed = {fill if v is None else (v if c == "custom_track" else int(v)) for v in dom}
        counts = pa[c].value_counts()
        assert set(counts.index) <= allowed
        k = len(dom)
        mean, sd = n / k, math.sqrt(n * (1 / k) * (1 - 1 / k))
        for v in dom:
            key = fill if v is None else (v if c == "custom_track" else int(v))
            nulls_to_fill = sum(1 for x in dom if (fill if x is None else (x if c == "custom_track" else int(x))) == key)
            assert abs(counts.get(key, 0) - mean * nulls_to_fill) <= 5 * sd * nulls_to_fill


def test_time_uuid_example(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 123456),)], "ts timestamp")
    assert df.select(time_uuid("ts", F.lit(42))).first()[0] == "868b6680-a88c-11ee-8000-00000000002a"


def test_assign_time_uuid_brute_force(spark, folder):
    got = synth.run_assign_time_uuid(spark, folder).toPandas()
    t = pd.read_parquet(f"{folder}/tracking.parquet", columns=["create_time", "ts"]).dropna(subset=["ts"])
    t = t.sort_values(["ts", "create_time"]).reset_index(drop=True)
    gregorian = dt.datetime(1582, 10, 15, tzinfo=dt.timezone.utc)
    expected = {}
    for n, row in t.iterrows():
        ticks = (row["ts"].to_pydatetime() - gregorian) // dt.timedelta(microseconds=1) * 10
        u = uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000, 0x80, 0x00, n))
        expected[row["create_time"]] = str(u)
    assert dict(zip(got["create_time"], got["new_id"])) == expected


def test_row_numbering_equals_one_window(spark, folder):
    timed = read_table(spark, folder, "tracking").where("ts is not null").select("ts", "create_time").distinct()
    order = [F.col("ts"), F.col("create_time")]
    got = global_row_number(timed, order, name="n")
    want = timed.withColumn("n", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    assert global_row_number(timed.limit(0), order).count() == 0


def test_rows_of_one_time_are_numbered_by_several_tasks(spark):
    rows = spark.range(40000).select(F.lit(dt.datetime(2024, 1, 1)).alias("ts"), F.xxhash64("id").alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = global_row_number(rows, [F.col("ts"), F.col("k")], name="n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # One file for each range.
    assert len(got.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = [r.n for r in got.orderBy("k").collect()]
    assert numbered == list(range(40000))
