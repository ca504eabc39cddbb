"""Version-1 (time-based) UUIDs as column expressions.

A version-1 UUID stores a 60-bit count of 100-nanosecond ticks since
1582-10-15 UTC, split into time_low (32 bits), time_mid (16 bits) and
time_hi (12 bits, after the version digit 1), then a 14-bit clock sequence
behind the variant bits 10, then a 48-bit node.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-nanosecond ticks between 1582-10-15 and 1970-01-01.
GREGORIAN_TO_UNIX_TICKS = 122_192_928_000_000_000
TICKS_PER_MICRO = 10

# 8-4-4-4-12 hexadecimal digits with version digit 1 (either case).
V1_UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_v1_uuid(value) -> Column:
    """True for a well-formed version-1 UUID text, False otherwise (NULL stays NULL)."""
    return _col(value).rlike(V1_UUID_PATTERN)


def time_uuid(ts, node, clock_seq=0) -> Column:
    """Lower-case version-1 UUID whose time is ``ts`` and whose node is ``node``.

    ``node`` is a long used as the 48-bit node field, so distinct nodes give
    distinct ids for equal times.
    """
    ticks = F.unix_micros(_col(ts)) * F.lit(TICKS_PER_MICRO) + F.lit(GREGORIAN_TO_UNIX_TICKS)
    time_low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    seq = (F.lit(clock_seq) if isinstance(clock_seq, int) else _col(clock_seq)).cast("long")
    clock = seq.bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    node48 = _col(node).cast("long").bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    return F.format_string("%08x-%04x-%04x-%04x-%012x", time_low, time_mid, time_hi, clock, node48)


def uuid_ticks(value) -> Column:
    """The 60-bit tick count of a version-1 UUID; NULL when it is not one."""
    v = _col(value)
    low = F.conv(F.substring(v, 1, 8), 16, 10).cast("long")
    mid = F.conv(F.substring(v, 10, 4), 16, 10).cast("long")
    hi = F.conv(F.substring(v, 16, 3), 16, 10).cast("long")
    ticks = F.shiftleft(hi, 48).bitwiseOR(F.shiftleft(mid, 32)).bitwiseOR(low)
    return F.when(is_v1_uuid(v), ticks)


def uuid_time(value) -> Column:
    """The time embedded in a version-1 UUID, truncated to microseconds."""
    ticks = uuid_ticks(value) - F.lit(GREGORIAN_TO_UNIX_TICKS)
    micros = (ticks - F.pmod(ticks, F.lit(TICKS_PER_MICRO))) / F.lit(TICKS_PER_MICRO)
    return F.timestamp_micros(micros.cast("long"))
