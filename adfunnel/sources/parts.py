"""Tables made of immutable parts, with a log of the parts that are live.

Each write puts its rows into a new folder, one part per bucket, and then adds one
small file to the log: the list of all live parts. Readers take the newest list, so
they see a write as a whole or not at all, and a write that stops half-way changes
nothing. When a bucket has gathered several parts of one level, they are merged into
one part of the next level; what a reader opens per bucket then grows with the
logarithm of the number of writes.

A table has one writer at a time. Parts that no list names any longer are not
removed; storage rules for old files can do that.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one file of a merged part should hold.
ROWS_PER_FILE = 4_000_000
#: Files per bucket that a write may use; small ones share a file.
FILES_PER_WRITE = 8


@dataclass
class PartTable:
    """One table under ``root``.

    ``bucket`` deals rows to buckets by a text without slashes, never null, and
    ``spread`` names the columns that deal the rows of a large bucket to files.
    ``merge`` turns the rows of some parts of a bucket into the rows that replace
    them. ``stats`` are aggregates kept in the log for each part.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    bucket: Column
    spread: list[str]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    stats: dict[str, Column] = field(default_factory=dict)
    parts_per_level: int = 8
    # The log entry read last; entries never change.
    _entries: dict[int, dict] = field(default_factory=dict, repr=False)

    def _versions(self) -> list[int]:
        try:
            files = self.spark.read.text(f"{self.root}/log").inputFiles()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({int(re.search(r"version=(\d+)", f).group(1)) for f in files})

    def _entry(self, version: int) -> dict:
        if version not in self._entries:
            self._entries = {version: json.loads(self.spark.read.text(f"{self.root}/log/version={version}").first()[0])}
        return self._entries[version]

    def state(self, before: int | None = None, versions: list[int] | None = None) -> dict | None:
        """The newest log entry, or the newest one written before batch ``before``; None without any."""
        for version in reversed(self._versions() if versions is None else versions):
            entry = self._entry(version)
            if before is None or entry["batch"] < before:
                return entry
        return None

    def parts(self, buckets: Iterable[str] | None = None, before: int | None = None) -> list[dict]:
        """The live parts, of some buckets or all."""
        live = (self.state(before) or {"parts": []})["parts"]
        wanted = None if buckets is None else set(buckets)
        return [p for p in live if wanted is None or p["bucket"] in wanted]

    def read(self, parts: list[dict] | None = None) -> DataFrame:
        """The stored rows of ``parts``, or of all live ones."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p['path']}" for p in parts])

    def current(self) -> DataFrame:
        """The table's rows with all its parts merged."""
        return self.merge(self.read())

    def buckets_of(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def add(self, rows: DataFrame, batch: int | None = None, replace: Iterable[str] | None = None, replace_added: bool = False, **notes) -> list[dict]:
        """Stores ``rows`` as new parts and returns these.

        ``batch`` numbers the writes of a stream; a batch written again takes the
        place of its first try. Without it, writes are numbered on. Live parts of the
        buckets in ``replace`` are left out from now on; with ``replace_added``, also
        those of every bucket that ``rows`` has. ``notes`` are kept in the log entry.
        """
        versions = self._versions()
        last = self.state(batch, versions) or {"batch": -1, "parts": []}
        added = self._store(rows, {}, FILES_PER_WRITE)
        gone = set(replace or ()) | {p["bucket"] for p in added if replace_added}
        live = [p for p in last["parts"] if p["bucket"] not in gone] + added
        entry = {"batch": last["batch"] + 1 if batch is None else batch, **notes}
        version = max(versions, default=-1) + 1
        self._log(version, {**entry, "added": added, "parts": live})
        self._merge_full_levels(version, entry, live)
        return added

    def added_after(self, batch: int) -> list[dict]:
        """The parts that batches after ``batch`` have written, merged since or not."""
        added: dict[int, list[dict]] = {}
        for version in reversed(self._versions()):
            entry = self._entry(version)
            if entry["batch"] <= batch:
                break
            # Of a batch written twice, the later try counts.
            if "added" in entry:
                added.setdefault(entry["batch"], entry["added"])
        return [p for parts in added.values() for p in parts]

    def _merge_full_levels(self, version: int, entry: dict, live: list[dict]) -> None:
        while full := [k for k, n in Counter((p["bucket"], p["level"]) for p in live).items() if n >= self.parts_per_level]:
            level = {bucket: max(n for b, n in full if b == bucket) for bucket, _ in full}
            old = [p for p in live if p["level"] <= level.get(p["bucket"], -1)]
            rows = Counter()
            for p in old:
                rows[p["bucket"]] += p["rows"]
            merged = self._store(self.merge(self.read(old)), {b: n + 1 for b, n in level.items()}, 1 + max(rows.values()) // ROWS_PER_FILE)
            live = [p for p in live if p not in old] + merged
            version += 1
            self._log(version, {**entry, "parts": live})

    def _store(self, rows: DataFrame, levels: dict[str, int], files: int) -> list[dict]:
        folder = f"data/{uuid.uuid4().hex}"
        file = F.pmod(F.xxhash64(*self.spread), F.lit(files))
        dealt = rows.select(*self.schema.names, self.bucket.alias("_bucket")).repartition("_bucket", file)
        dealt.write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_bucket", T.StringType())])).parquet(f"{self.root}/{folder}")
        found = stored.groupBy("_bucket").agg(F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in self.stats.items()]).collect()
        part = lambda r: {"bucket": r["_bucket"], "path": f"{folder}/_bucket={r['_bucket']}", "level": levels.get(r["_bucket"], 0)}
        return [part(r) | {k: r[k] for k in ("rows", *self.stats)} for r in found]

    def _log(self, version: int, entry: dict) -> None:
        line = self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(entry)).alias("value"))
        # Appending leaves the remains of a stopped write alone; they hold no list.
        line.write.mode("append").text(f"{self.root}/log/version={version}")
