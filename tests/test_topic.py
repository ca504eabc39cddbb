"""Topic decoding, topic health reports and the producer, on hand-made records and the test tables."""

import datetime as dt
import json

import pandas as pd
import pytest
from adfunnel.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
U1 = "868b6680-a88c-11ee-8000-00000000002a"
U2 = "868b6680-a88c-11ee-8000-00000000002b"


def records(spark, values, partition=0, start=0, timestamps=None):
    rows = []
    for i, v in enumerate(values):
        value = None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8"))
        ts = timestamps[i] if timestamps else T0 + dt.timedelta(seconds=i)
        rows.append((None, value, "job_events", partition, start + i, ts, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_only_one_json_value_decodes(spark):
    from adfunnel.functions.json_codec import first_list_item, is_json_object

    # Made-up records: text after the value, two values, a stray bracket, a repeated name.
    rows = [('{"a":1}', True), ('{"a":1}{"a":2}', False), ('{"a":1} xyz', False), ('{"a":1}]', False), ('{"a":1,"a":2}', True), (" {} ", True), ("[1]", False), ("", False), (None, False)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    assert [bool(r[0]) for r in df.select(is_json_object("t")).collect()] == [w for _, w in rows]
    bodies = [('[{"a":1,"a":2}]', True), ('[{"a":1}] x', False), ("[]", False), ('{"a":1}', False)]
    df = spark.createDataFrame(bodies, "t string, want boolean")
    assert [r[0] is not None for r in df.select(first_list_item("t")).collect()] == [w for _, w in bodies]
