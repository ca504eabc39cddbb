"""Event-type predicates and spelling checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import STAGES

# Zero-width characters removed before comparing spellings:
# ZERO WIDTH SPACE, ZERO WIDTH NON-JOINER, ZERO WIDTH JOINER, WORD JOINER,
# ZERO WIDTH NO-BREAK SPACE.
ZERO_WIDTH_PATTERN = "[\u200b\u200c\u200d\u2060\ufeff]"
EDGE_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_stage(track) -> Column:
    """True when the event type is exactly one of the four stages."""
    return _col(track).isin(*STAGES)


def tidy_spelling(track) -> Column:
    """Zero-width characters removed, edge white space trimmed, lower case."""
    t = F.regexp_replace(_col(track), ZERO_WIDTH_PATTERN, "")
    t = F.regexp_replace(t, EDGE_WHITESPACE_PATTERN, "")
    return F.lower(t)


def is_stage_variant(track) -> Column:
    """Not a stage as stored, but one after :func:`tidy_spelling`."""
    return ~is_stage(track) & tidy_spelling(track).isin(*STAGES)


def stage_count(stage: str) -> Column:
    """Number of rows whose ``custom_track`` is ``stage``."""
    return F.count_if(F.col("custom_track") == F.lit(stage))


def stage_sum(stage: str, value) -> Column:
    """Sum of ``value`` over rows of ``stage``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(F.col("custom_track") == F.lit(stage), _col(value))), F.lit(0)).cast("long")
