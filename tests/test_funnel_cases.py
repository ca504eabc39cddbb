"""Hand-derived funnel cases: the measure-keyed merge, defaults, boundaries and the append-only cycle."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adfunnel.sources.warehouse import read_fact
from adfunnel.plans.loads import build_fact, incremental_cycle
from adfunnel.schemas import JOB_SCHEMA, TRACKING_SCHEMA


def t(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us)


def tracking(spark, rows):
    out = [(f"id-{i}", *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, TRACKING_SCHEMA)


def job(spark):
    return spark.createDataFrame([(1, 100, 900, 800, "Engineer", t(0, 0))], JOB_SCHEMA)


def test_edge_cases(spark):
    rows = [
        (t(10, 5), 1, "click", 1, 10, 20, 1),
        (t(10, 10), 1, "click", 2, 10, 20, 1),
        (t(10, 15), 1, "click", None, 10, 20, 1),
        (t(10, 20), 1, "conversion", 1, 10, 20, 1),
        (t(10, 59, 59), 1, "qualified", 1, 10, 20, 1),
        (t(11, 0), 1, "unqualified", 7, 10, 20, 1),
        (t(11, 30), 0, "click", 2, None, None, None),
        (t(11, 40), None, "click", 1, 10, 20, 1),
        (t(11, 45), 1, None, 1, 10, 20, 1),
        (t(11, 50), 1, "Click", 1, 10, 20, 1),
        (t(12, 0), 1, "alive", 1, 10, 20, 1),
    ]
    fact = build_fact(tracking(spark, rows), job(spark))
    got = sorted(
        (r.job_id, r.hours, r.publisher_id, r.campaign_id, r.group_id, r.bid_set, r.spend_hour, r.clicks, r.conversion,
         r.qualified_application, r.disqualified_application, r.company_id, r.latest_modified_time, r.sources)
        for r in fact.collect()
    )
    mark = t(12, 0)
    assert got == sorted([
        (1, 10, 1, 10, 20, 1.0, 3, 3, 0, 0, 0, 100, mark, "Cassandra"),
        (1, 10, 1, 10, 20, 1.0, 1, 0, 1, 1, 0, 100, mark, "Cassandra"),
        (1, 11, 1, 10, 20, 7.0, 7, 0, 0, 0, 1, 100, mark, "Cassandra"),
        (0, 11, 0, 0, 0, 2.0, 2, 1, 0, 0, 0, None, mark, "Cassandra"),
    ])


def test_half_up_mean_and_null_time(spark):
    bids = [1] * 23 + [0] * 17
    rows = [(t(10, i % 60), 1, "click", b, 10, 20, 1) for i, b in enumerate(bids)]
    fact = build_fact(tracking(spark, rows), job(spark)).collect()
    assert [r.bid_set for r in fact] == [0.58]
    null_time = [(None, 1, "click", 1, 10, 20, 1), (None, 1, "conversion", 1, 10, 20, 1)]
    rows = build_fact(tracking(spark, null_time), job(spark)).collect()
    assert len(rows) == 2 and {(r.clicks, r.conversion) for r in rows} == {(1, 0), (0, 1)}


def test_three_append_cycles(spark):
    root = tempfile.mkdtemp(prefix="cycles-")
    fact = f"{root}/fact"
    a = (t(10, 0, 0, 200000), 1, "click", 1, 10, 20, 1)
    b = (t(10, 30, 0, 400000), 1, "click", 1, 10, 20, 1)
    c = (t(10, 30, 0, 900000), 1, "click", 1, 10, 20, 1)
    d = (t(10, 45), 1, "click", 1, 10, 20, 1)
    e = (t(9, 0), 1, "click", 1, 10, 20, 1)
    _, r1 = incremental_cycle(tracking(spark, [a, b]), job(spark), fact)
    _, r2 = incremental_cycle(tracking(spark, [a, b, c]), job(spark), fact)
    _, r3 = incremental_cycle(tracking(spark, [a, b, c, d, e]), job(spark), fact)
    assert (r1.loaded, r2.loaded, r3.loaded) == (True, False, True)
    totals = read_fact(spark, fact).groupBy("hours").agg(F.sum("clicks").alias("n")).collect()
    assert {r.hours: r.n for r in totals} == {10: 5}


def test_three_recompute_cycles(spark):
    from adfunnel.plans.cycles import recompute_cycle

    root = tempfile.mkdtemp(prefix="recompute-")
    fact = f"{root}/fact"
    a = (t(10, 0, 0, 200000), 1, "click", 1, 10, 20, 1)
    b = (t(10, 30, 0, 400000), 1, "click", 1, 10, 20, 1)
    c = (t(10, 30, 0, 900000), 1, "click", 1, 10, 20, 1)
    d = (t(10, 45), 1, "click", 1, 10, 20, 1)
    e = (t(9, 0), 1, "click", 1, 10, 20, 1)
    day = dt.timedelta(days=1)
    mark = recompute_cycle(tracking(spark, [a, b]), job(spark), fact, None, day)
    mark = recompute_cycle(tracking(spark, [a, b, c]), job(spark), fact, mark, day)
    again = recompute_cycle(tracking(spark, [a, b, c, d, e]), job(spark), fact, mark, day)
    recompute_cycle(tracking(spark, [a, b, c, d, e]), job(spark), fact, mark, day)
    assert again == t(10, 45).replace(tzinfo=dt.timezone.utc)
    totals = read_fact(spark, fact).groupBy("hours").agg(F.sum("clicks").alias("n")).collect()
    assert {r.hours: r.n for r in totals} == {10: 4, 9: 1}
