"""JSON encoding and decoding of event records.

Decoding follows ``from_json`` in permissive mode with a declared schema: a
field that is absent, JSON null or not of its type (a quoted number, a
fraction, an integer beyond 32 bits) is NULL, unknown fields are ignored, a
number in a text field becomes its text, and anything that is not one JSON
object (NULL, empty, broken, a list, a leading byte-order mark) gives NULL in
every field. Time texts without an offset are read as UTC; numbers as epoch
seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TRACKING_SCHEMA

EVENT_FIELDS = [f.name for f in TRACKING_SCHEMA.fields]
INT_FIELDS = ["job_id", "bid", "campaign_id", "group_id", "publisher_id"]

DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}

# ISO-8601 in UTC with microseconds, so a round trip keeps every fraction.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value) -> Column:
    """A binary message value as text, invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(_col(value).cast("string"))


def decode_event(text) -> Column:
    """Struct of the eight event fields parsed from JSON text."""
    return F.from_json(_col(text), TRACKING_SCHEMA, DECODE_OPTIONS)


def is_one_json_value(text) -> Column:
    """Whether a text is exactly one JSON value, with nothing but white space around it."""
    t = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(alone & whole, F.lit(False))


def is_json_object(text) -> Column:
    return is_one_json_value(text) & F.json_object_keys(_col(text)).isNotNull()


def encode_event(*cols) -> Column:
    """UTF-8 JSON bytes of the given columns as one object, NULLs kept as null."""
    fields = cols or EVENT_FIELDS
    return F.encode(F.to_json(F.struct(*[_col(c) for c in fields]), ENCODE_OPTIONS), "UTF-8")


def first_list_item(body) -> Column:
    """First element of a JSON list as compact JSON text, when it is an object.

    NULL for a NULL body, text that does not parse as JSON, a value that is not
    a list, an empty list, or a first element that is not an object.
    """
    b = _col(body)
    first = F.get_json_object(b, "$[0]")
    ok = is_one_json_value(b) & (F.json_array_length(b) > 0) & F.json_object_keys(first).isNotNull()
    return F.when(ok, first)
