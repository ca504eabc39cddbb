"""The event topic: batch and streaming reads, and publishing.

With a Kafka connector on the classpath the topic is read with
``format('kafka')`` (``subscribe``, ``startingOffsets=earliest``,
``failOnDataLoss=false``) and written with ``format('kafka')``. Without one,
the topic is a folder of Parquet files with Kafka's record columns (key,
value, topic, partition, offset, timestamp, timestampType), which the file
stream source reads file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA

#: What one micro-batch takes at most, so that a new stream over a long topic does not read it all at once.
FILES_PER_BATCH = 4
OFFSETS_PER_BATCH = 20_000_000
#: The same for a topic archive, whose files may be many and small: about as many records as ``OFFSETS_PER_BATCH``.
BYTES_PER_BATCH = 1 << 30

KAFKA_READ_DEFAULTS = {"startingOffsets": "earliest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": str(OFFSETS_PER_BATCH)}


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic stored as Parquet files."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest record.

    ``fmt='kafka'`` needs ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``; lost offsets are tolerated, and ``maxOffsetsPerTrigger`` changes the
    size of a batch. For files, ``path`` is a folder or a glob of Parquet files, and
    a batch takes ``max_files_per_trigger`` of them, or with ``max_bytes_per_trigger``
    as many as hold that much: then the number of batches follows the amount of data.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        return reader.options(**{**KAFKA_READ_DEFAULTS, **(options or {})}).load()
    most = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.schema(MESSAGE_SCHEMA).option(*most).options(**(options or {})).load(path)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``, so the file stream source accepts it."""
    return path[:-1] + f"[{path[-1]}]"


def as_records(values: DataFrame, topic: str, partition=None, offset=None, timestamp=None) -> DataFrame:
    """Rows with a ``value`` column shaped as unkeyed topic records."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
        (offset if offset is not None else F.monotonically_increasing_id()).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_messages(values: DataFrame, target: str, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish the ``value`` column as unkeyed records of ``topic``.

    ``fmt='kafka'`` sends each value with no key; otherwise records are
    appended as Parquet files under ``target``.
    """
    if fmt == "kafka":
        values.select("value").write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    cols = values.columns
    records = values if "topic" in cols and "partition" in cols else as_records(values, topic)
    records.select(*[f.name for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(target)
