"""Schemas, grain and stage names shared by every job."""

from pyspark.sql import types as T

# Event types counted by the funnel, and the fact column that counts each.
STAGES = ("click", "conversion", "qualified", "unqualified")
STAGE_COUNT_COLUMNS = {
    "click": "clicks",
    "conversion": "conversion",
    "qualified": "qualified_application",
    "unqualified": "disqualified_application",
}

# The grain of the hourly fact.
GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# Columns that get 0 when NULL before aggregation.
FILLED_WITH_ZERO = ["bid", "campaign_id", "group_id", "publisher_id"]

# Constant lineage value written to the fact's ``sources`` column.
SOURCE_NAME = "Cassandra"

# Warehouse mark used when the fact table is empty or missing.
EMPTY_WAREHOUSE_MARK = "1998-01-01 23:59:59"

TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("create_time", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("job_id", T.IntegerType()),
        T.StructField("custom_track", T.StringType()),
        T.StructField("bid", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("publisher_id", T.IntegerType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING_SCHEMA.fields]
EVENT_CONTENT_COLUMNS = TRACKING_COLUMNS[1:]

JOB_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

API_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.IntegerType()),
        T.StructField("dates", T.DateType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("publisher_id", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("bid_set", T.DoubleType()),
        T.StructField("spend_hour", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("qualified_application", T.LongType()),
        T.StructField("disqualified_application", T.LongType()),
        T.StructField("sources", T.StringType()),
        T.StructField("latest_modified_time", T.TimestampType()),
        T.StructField("company_id", T.IntegerType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The warehouse numbers the rows it stores.
WAREHOUSE_FACT_SCHEMA = T.StructType([T.StructField("row_id", T.LongType())] + FACT_SCHEMA.fields)
WAREHOUSE_FACT_COLUMNS = [f.name for f in WAREHOUSE_FACT_SCHEMA.fields]

TABLE_SCHEMAS = {
    "tracking": TRACKING_SCHEMA,
    "job": JOB_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "warehouse_fact": WAREHOUSE_FACT_SCHEMA,
}
