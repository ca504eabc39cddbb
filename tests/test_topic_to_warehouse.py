"""The stored fact follows the topic: batch upserts, daily loads with restarts, record accounts and lag."""

import datetime as dt
import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F
from adfunnel.sources.tables import read_table
from adfunnel.streaming import warehouse

from .compare import data_dir


def test_lag_covers_every_stored_record(spark):
    folder = data_dir("odd")
    lag = warehouse.run_stream_funnel_lag(spark, folder)
    audit = warehouse.run_topic_funnel_audit(spark, folder)
    assert lag.agg(F.sum("pending_records")).first()[0] == audit.agg(F.sum(F.expr("records - rejected"))).first()[0]
    assert lag.where("oldest_wait_seconds <= 0 or oldest_wait_seconds > 900 or mark_gap_seconds < 0").count() == 0


def test_loads_pause_between_cycles(spark, monkeypatch):
    messages = read_table(spark, data_dir("odd"), "messages")
    pauses = []
    monkeypatch.setattr(warehouse, "time", SimpleNamespace(sleep=pauses.append))
    warehouse.topic_to_fact(messages, read_table(spark, data_dir("odd"), "job"), tempfile.mkdtemp(prefix="pause-"), warehouse.midnights(messages)[:3])
    assert pauses == [60.0, 60.0]
