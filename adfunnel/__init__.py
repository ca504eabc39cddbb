"""adfunnel: an hourly job-advert funnel built on Spark.

Tracking events (clicks, conversions, qualified and unqualified applications)
are cleaned, bucketed by UTC date and hour, aggregated into a funnel fact,
enriched with the job's company and loaded into a date-partitioned warehouse
table, in full or incrementally. A Structured Streaming ingest keeps the event
store current from a message topic.

Packages:

* ``functions``  column expressions (time buckets, rounding, JSON, time UUIDs)
* ``operators``  DataFrame -> DataFrame transformations
* ``sources``    readers and writers for the event store, warehouse and topic
* ``plans``      batch jobs and reports that combine the above
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
