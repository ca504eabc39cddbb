"""Event cleaning: projection, validity filter, defaults and time buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stages import is_stage
from ..functions.time_buckets import utc_date, utc_hour
from ..schemas import EVENT_CONTENT_COLUMNS, FILLED_WITH_ZERO


def project_tracking(events: DataFrame) -> DataFrame:
    """Every event column except the id ``create_time``."""
    return events.select(*EVENT_CONTENT_COLUMNS)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events without a job or an event type; job 0 is kept."""
    return events.where(F.col("job_id").isNotNull() & F.col("custom_track").isNotNull())


def filter_stage(events: DataFrame, stage: str | None = None) -> DataFrame:
    """Keep one stage (exact, case-sensitive), or all four when ``stage`` is None."""
    if stage is None:
        return events.where(is_stage("custom_track"))
    return events.where(F.col("custom_track") == F.lit(stage))


def fill_event_defaults(events: DataFrame) -> DataFrame:
    """NULL bid and attribution ids become 0 (a NULL bid lowers the mean)."""
    return events.fillna(0, subset=FILLED_WITH_ZERO)


def add_time_buckets(events: DataFrame) -> DataFrame:
    """UTC ``dates`` and ``hours`` of ``ts``; NULL when ``ts`` is NULL."""
    return events.withColumns({"dates": utc_date("ts"), "hours": utc_hour("ts")})


def clean_events(tracking: DataFrame) -> DataFrame:
    """Valid events with defaults filled and time buckets, every type kept."""
    return (
        tracking.transform(project_tracking)
        .transform(filter_valid_events)
        .transform(fill_event_defaults)
        .transform(add_time_buckets)
        .select("ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id", "dates", "hours")
    )


def stage_events(tracking: DataFrame) -> DataFrame:
    """Clean events of the four funnel stages only."""
    return clean_events(tracking).transform(filter_stage)
