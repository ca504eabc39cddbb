"""How the sources of each language differ in their words.

Terms are counted per task first. What is shuffled afterwards are digests of 64
bits; the texts wait in the stored counts. The least and the greatest text of each
digest tell whether several terms share it; such terms are told apart by their
texts. Only the terms that the report names are joined with their texts at the end.

A term's share in a group of documents is smoothed by one and kept in whole
billionths. The divergence of a share ``p`` from a share ``q`` is
``(p - q)^2 / q``, rounded down.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import read_documents, written

#: ASCII letters and everything beyond ASCII, over UTF-8 bytes.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Factors of the number of parts; one after the other, they keep products within 64 bits.
PARTS = (31_250, 32_000)
#: Terms by source that a task holds before it passes its counts on.
HELD_TERMS = 600_000
#: Rows a task passes on at once.
BATCH_ROWS = 20_000
#: Parts in which the terms of one group are ranked before they meet.
RANK_PARTS = 64

KEY = ["digest", "spelt"]
COUNTED = "lang string, term string, spread array<struct<source:string,n:bigint,docs:bigint>>"


def _counted(batches):
    """Per language and term of one task: occurrences in each source, and documents with the term."""
    held: dict[str, dict[str, tuple[Counter, Counter]]] = defaultdict(lambda: defaultdict(lambda: (Counter(), Counter())))
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("spread", pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])))])

    def flushed():
        for lang, sources in held.items():
            # The counts of all sources one below the other, then ordered by term.
            names, counters = list(sources), list(sources.values())
            terms = pa.array(chain.from_iterable(n for n, _ in counters), pa.binary()).cast(pa.string()).dictionary_encode()
            number = terms.indices.to_numpy()
            order = np.argsort(number, kind="stable")
            source = np.repeat(np.arange(len(names), dtype=np.int32), [len(n) for n, _ in counters])[order]
            n = np.fromiter(chain.from_iterable(n.values() for n, _ in counters), np.int64, len(number))[order]
            docs = np.fromiter((d[t] for c, d in counters for t in c), np.int64, len(number))[order]
            ends = np.r_[0, np.cumsum(np.bincount(number, minlength=len(terms.dictionary)))].astype(np.int32)
            entries = pa.StructArray.from_arrays([pa.array(names, pa.string()).take(pa.array(source)), pa.array(n), pa.array(docs)], ["source", "n", "docs"])
            spread = pa.ListArray.from_arrays(pa.array(ends), entries)
            for start in range(0, len(spread), BATCH_ROWS):
                part = slice(start, start + BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(spread[part]), pa.string()), terms.dictionary[part], spread[part]], schema=schema)
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            terms = TERM.findall((text.as_py() or "").encode().lower())
            if terms:
                n, docs = held[lang.as_py()][source.as_py()]
                size -= len(n)
                n.update(terms)
                docs.update(set(terms))
                size += len(n)
            if size >= HELD_TERMS:
                yield from flushed()
                size = 0
    yield from flushed()


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the whole part of n + 1 parts of a billion in total + terms; exact for up to 10^14 occurrences."""
    div, whole = lambda a, b: F.call_function("div", a, b), total + terms
    first, second = map(F.lit, PARTS)
    above = (n + 1) * first
    return div(above, whole) * second + div((above % whole) * second, whole) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, digest, spelt, total, spread): terms in enough documents of a language, with their count per source.

    ``counts`` has (lang, term, spread, digest). ``spelt`` is null, or the term itself
    if its digest stands for several.
    """
    shared = counts.groupBy("digest").agg(F.min("term").alias("lo"), F.max("term").alias("hi")).where("lo <> hi").select(F.col("digest").alias("_shared"))
    # Stored, so that its size is known: hardly ever a row, and then no reason to shuffle the counts.
    shared = written(shared, "shared-digests")
    spelt = F.when(F.col("_shared").isNotNull(), F.col("term")).alias("spelt")
    keyed = counts.join(shared, F.col("digest") == F.col("_shared"), "left").select("lang", "digest", spelt, "spread")
    # All that follows happens where a digest's rows have met.
    by_source = keyed.repartition("digest").select("lang", *KEY, F.inline("spread")).groupBy("lang", "source", *KEY).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    spread = F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("spread")
    return by_source.groupBy("lang", *KEY).agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), spread).where(F.col("docs") >= least_documents).drop("docs")


def _pair_sums(batches):
    """Divergence of each source's shares from each other's, by place in the list of sources, summed over terms."""
    for batch in batches:
        langs, shares = batch.column(0).dictionary_encode(), batch.column(1)
        for i, lang in enumerate(langs.dictionary):
            rows = shares.filter(pa.compute.equal(langs.indices, i))
            p = rows.flatten().to_numpy().reshape(len(rows), -1)
            m = p.shape[1]
            for a in range(m):
                far = p[:, a : a + 1] - p
                sums = (far * far // p).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * m), pa.array([a] * m, pa.int32()), pa.array(range(m), pa.int32()), pa.array(sums)], ["lang", "a", "b", "value"])


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def _leading(rows: DataFrame, most: int) -> DataFrame:
    """Rows of each group whose value is among its ``most`` greatest, equal values included."""
    parts = Window.partitionBy("lang", "source", F.pmod("digest", F.lit(RANK_PARTS))).orderBy(F.desc("value"))
    whole = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    for window in (parts, whole):
        rows = rows.withColumn("place", F.rank().over(window)).where(F.col("place") <= most).drop("place")
    return rows


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` lists every other source and the divergence from it, summed over
    all terms of the language in at least ``least_documents`` documents. Part
    ``term`` lists the ``top_terms`` terms that are most over-represented in the
    source. Both are ranked by value, then by item.

    ``docs`` has (text, lang, source), nulls counting as empty; other columns are
    not read. Repeated rows count as documents of their own. A language without
    terms has pairs of value 0, one with a single source has none, and an empty
    table gives an empty result.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = docs.select(empty("lang"), empty("source"), "text")
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    counts = written(rows.mapInArrow(_counted, COUNTED).withColumn("digest", digest), "term-counts")
    terms = written(kept_terms(counts, least_documents), "kept-terms")

    # One row per language: its number of terms, their count, and each source with its own count.
    groups = rows.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n"))
    in_terms = terms.select("lang", F.explode("spread").alias("source", "n"))
    totals = groups.union(in_terms).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("all"))
    sources = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
    langs = written(sources.join(sizes, "lang", "left").na.fill(0, ["terms", "all"]), "languages")

    shares = F.transform("sources", lambda s: share(F.coalesce(F.try_element_at("spread", s["source"]), F.lit(0)), s["n"], F.col("terms")))
    sums = terms.join(langs, "lang").select("lang", shares.alias("p")).mapInArrow(_pair_sums, "lang string, a int, b int, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = langs.select("lang", "sources", F.posexplode("sources").alias("a", "s")).select("lang", "a", F.col("s.source").alias("source"), F.posexplode("sources").alias("b", "t"))
    pairs = named.where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("t.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    own = langs.select("lang", "terms", "all", F.inline("sources")).withColumnRenamed("n", "own")
    found = terms.select("lang", *KEY, "total", F.explode("spread").alias("source", "n")).join(own, ["lang", "source"])
    p, q = share(F.col("n"), F.col("own"), F.col("terms")), share(F.col("total"), F.col("all"), F.col("terms"))
    over = found.select("lang", "source", *KEY, p.alias("p"), q.alias("q")).where("p > q")
    top = _leading(over.select("lang", "source", *KEY, divergence(F.col("p"), F.col("q")).alias("value")), top_terms)
    wanted = top.where("spelt is null").select("digest").distinct()
    texts = counts.select("digest", "term").join(wanted, "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("term"))
    item = F.coalesce("spelt", "term").alias("item")
    top = top.join(texts, "digest", "left").select("lang", "source", F.lit("term").alias("part"), item, "value")
    return _ranked(pairs).union(_ranked(top).where(F.col("rank") <= top_terms))


def run_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of every source of ``documents`` from the others of its language, and its typical terms."""
    return source_divergence(read_documents(spark, data_dir))
