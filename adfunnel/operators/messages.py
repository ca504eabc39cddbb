"""Topic records: decoding, outcome classification and record selection.

A record's value is UTF-8 JSON with the eight event fields. Decoding is
``from_json`` with the event schema in permissive mode (see
:mod:`adfunnel.functions.json_codec`), applied only to values that are one
JSON object, so a list, a byte-order mark or broken text gives NULL in every
field. A record is storable when its decoded ``create_time`` is a version-1
UUID; the rest are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import EVENT_FIELDS, decode_event, is_json_object, message_text
from ..functions.timeuuid import is_v1_uuid

RECORD_COLUMNS = ["partition", "offset", "timestamp"]
# Order of records that carry the same id: broker time, then partition, then offset.
RECORD_ORDER = ["timestamp", "partition", "offset"]

# Decode outcomes in the order they are tested; the first that applies wins.
DECODE_OUTCOMES = ["no_value", "not_object", "no_id", "bad_id", "mistyped", "missing_field", "ok"]


def decode_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records with the eight decoded event fields, plus ``keep`` record columns.

    Adds ``_text`` (the value as text) for callers that classify records.
    """
    keep = RECORD_COLUMNS if keep is None else keep
    text = message_text("value")
    with_text = messages.select(*keep, text.alias("_text")).withColumn(
        "_obj", F.coalesce(is_json_object("_text"), F.lit(False))
    )
    decoded = F.when(F.col("_obj"), decode_event("_text"))
    return with_text.select(*keep, "_text", "_obj", decoded.alias("_e")).select(
        *keep, "_text", "_obj", *[F.col("_e")[f].alias(f) for f in EVENT_FIELDS]
    )


def storable(decoded: DataFrame) -> Column:
    """True when the decoded id is a version-1 UUID."""
    return F.coalesce(is_v1_uuid("create_time"), F.lit(False))


def reject_reason(text="_text") -> Column:
    """Why a decoded record cannot be stored (NULL when it can)."""
    t = F.col(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("no_value"))
        .when(~F.col("_obj"), F.lit("not_json_object"))
        .when(F.col("create_time").isNull(), F.lit("no_id"))
        .when(~is_v1_uuid("create_time"), F.lit("bad_id"))
    )


def with_raw_fields(decoded: DataFrame, text: str = "_text") -> DataFrame:
    """Adds ``_raw``: the record's top-level fields as a map of raw texts (NULL when not one object)."""
    return decoded.withColumn("_raw", F.when(F.col("_obj"), F.from_json(F.col(text), "map<string,string>")))


def decode_outcome(text="_text") -> Column:
    """The first decode outcome that applies to a record from :func:`with_raw_fields` (see ``DECODE_OUTCOMES``)."""
    t = F.col(text)
    raw = F.col("_raw")
    present = [F.map_contains_key(raw, f) for f in EVENT_FIELDS]
    mistyped = F.lit(False)
    for f, p in zip(EVENT_FIELDS, present):
        mistyped = mistyped | (p & raw[f].isNotNull() & F.col(f).isNull())
    missing = F.lit(False)
    for p in present:
        missing = missing | ~p
    return (
        F.when(t.isNull() | (t == ""), F.lit("no_value"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(F.col("create_time").isNull(), F.lit("no_id"))
        .when(~is_v1_uuid("create_time"), F.lit("bad_id"))
        .when(mistyped, F.lit("mistyped"))
        .when(missing, F.lit("missing_field"))
        .otherwise(F.lit("ok"))
    )


def _pick(records: DataFrame, order: list[str], pick, extra: list[str]) -> DataFrame:
    # max/min over a struct led by the ordering columns: a hash aggregate with
    # map-side partial results, so a repeated id never gathers in one task.
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in EVENT_FIELDS[1:] + extra])
    chosen = records.groupBy("create_time").agg(pick(packed).alias("_p"))
    return chosen.select("create_time", *[F.col("_p")[c].alias(c) for c in EVENT_FIELDS[1:] + extra])


def latest_per_id(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per ``create_time``: the record with the latest timestamp, then partition, then offset."""
    return _pick(records, RECORD_ORDER, F.max, extra or [])


def first_per_id(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per ``create_time``: the record with the earliest timestamp, then partition, then offset."""
    return _pick(records, RECORD_ORDER, F.min, extra or [])
