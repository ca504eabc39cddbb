"""Small pieces the text operators share: reading tables, white space, single evaluation and work tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in a new folder of the session's shared storage and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task; memory that earlier ones no longer use goes back to the system.

    Arrow would keep it for each Python worker, and workers outlive their tasks.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


#: Separators that Python's own split() takes for white space and Unicode does not.
_NOT_BLANK = re.compile("[\x1c-\x1f]")
#: Unicode white space, as ranges of a pattern.
UNICODE_BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNICODE_BLANK = re.compile(f"[{UNICODE_BLANKS}]+")


def white_space_chunks(text: str) -> list[str]:
    """What stands between Unicode white space."""
    return [c for c in _UNICODE_BLANK.split(text) if c] if _NOT_BLANK.search(text) else text.split()
