"""Near-duplicate documents by an n-gram Jaccard join with adaptive multi-match prefixes.

A document is the set of its word shingles. Shingles are ordered from rare
to common, so that the first few of a document, its prefix, meet few others. Two
similar documents share at least L shingles of prefixes lengthened by L - 1; each
document picks the L that promises the fewest candidates.

Large groups of near copies are not compared pair by pair. Equal sets are joined
first. Then each prefix shingle's most central document is compared with all
others that hold the shingle, and only documents still in different components
are compared with each other. Before two sets are brought together, short parity
marks of both rule out most pairs: marks never differ in more bits than the sets
differ in shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .text import in_turn, read_documents, written

#: Counters of shingles, which show the very common ones, and of words. A language's words grow far more slowly than
#: its texts, so their table need not grow; what shares a counter only costs time.
SKETCH, WORDS = 1 << 16, 1 << 18
#: Numbers of 64 bits in a document's parity mark.
MARKS = 8
#: Largest number of shared prefix shingles that a document may ask for.
MOST_MATCHES = 4
#: Bytes kept of each shingle's hash for comparing two sets.
KEPT_BYTES = 6
REMEMBERED_WORDS = 600_000
#: Bits that say which ids a join may find.
ID_BITS = 1 << 25


class WordHashes(dict):
    """64-bit hashes of words as written."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's words, A to Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def run_of_shingles(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the shingles at each word; fewer words than a shingle holds count as one."""
    if not len(h):
        return np.empty(0, np.uint64)
    width = min(size, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out + h[k : len(h) - width + 1 + k])
    return out


def shingle_hashes(text: str, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(run_of_shingles(word_hashes(text, hashes), size))


def least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Shingles that sets of n and m must share to be linked."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _shingle_counter(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(48)).astype(np.int64)


def _word_counter(h: np.ndarray) -> np.ndarray:
    return SKETCH + (h >> np.uint64(46)).astype(np.int64)


def _sketch(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles, then how many words fall on each counter, over all documents."""

    def counts(batches):
        hashes, total = WordHashes(), np.zeros(SKETCH + WORDS, np.int64)
        for batch in in_turn(batches):
            for text in batch.column(0):
                h = word_hashes(text.as_py() or "", hashes)
                np.add.at(total, _shingle_counter(np.unique(run_of_shingles(h, size))), 1)
                np.add.at(total, _word_counter(h), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["i", "n"])

    rows = texts.mapInArrow(counts, "i int, n bigint").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SKETCH + WORDS, np.int64)
    total[rows.column("i").to_numpy()] = rows.column("n").to_numpy()
    return total


def parity_marks(s: np.ndarray) -> np.ndarray:
    """A bit for each of 64 * MARKS classes of shingles: whether the set holds an odd number of them."""
    held = np.bincount((s & np.uint64(64 * MARKS - 1)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(held.astype(np.uint8)).view(np.int64)


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document (id, text): set size, digest of the set, prefix, matches asked for, and parity marks."""
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs.select("text"), size))

    def sets(batches):
        hashes, seen = WordHashes(), sketch.value
        usual = int(np.median(seen[:SKETCH]))
        for batch in in_turn(batches):
            sizes, digests, prefixes, matches, marks = [], [], [], [], []
            for text in batch.column(1):
                h = word_hashes(text.as_py() or "", hashes)
                s, at = np.unique(run_of_shingles(h, size), return_index=True)
                n = len(s)
                # A shingle is at most as common as its rarest word. Passages that recur make common shingles of rare words.
                words = seen[_word_counter(h)]
                rarest = np.min([words[at + k] for k in range(min(size, len(h)))], axis=0) if n else at
                excess = np.maximum(seen[_shingle_counter(s)] - 2 * usual, 0)
                rare_first = np.lexsort((s, rarest, excess))
                base = n - -(-percent * n // 100)
                # Candidates of a prefix are at most the other holders of its shingles, divided by the matches asked for.
                others = np.cumsum(np.maximum(excess, 1)[rare_first[: base + MOST_MATCHES]])
                asked = min(range(1, min(MOST_MATCHES, n - base) + 1), key=lambda k: others[base + k - 1] / k, default=0)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                prefixes.append(s[rare_first[: base + asked]].view(np.int64))
                matches.append(asked)
                marks.append(parity_marks(s))
            marks = np.array(marks, np.int64).reshape(-1, MARKS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(matches, pa.int32()), *(pa.array(marks[:, k]) for k in range(MARKS))],
                ["id", "n", "digest", "prefix", "asked", *(f"m{k}" for k in range(MARKS))],
            )

    marks = ", ".join(f"m{k} bigint" for k in range(MARKS))
    return docs.select("id", "text").mapInArrow(sets, f"id bigint, n int, digest binary, prefix array<bigint>, asked int, {marks}")


def _may_be_in(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``, false only where ``column`` is surely not in ``ids`` (id, no nulls).

    Ids are hashed to the bits of a table of at most 4 MB, which every task gets. Joins
    then need to move only the rows that may find a partner, and decide about them exactly.
    """
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(ID_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(place("id")).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("id"))).alias("_bits"))
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", F.bitmap_bucket_number(place(column))).join(F.broadcast(bits), "_part", "left").withColumn("maybe", held).drop("_part", "_bits")


def without_ids(docs: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``column`` is in ``ids`` (id, no nulls); only rows that may be in it are moved."""
    key = f"`{column}`"
    marked = _may_be_in(docs.select(F.struct("*").alias("row"), F.col(key).alias("_id")), "_id", ids)
    unsure = marked.where("maybe").join(ids, F.col("_id") == F.col("id"), "left_anti")
    return marked.where("not maybe").union(unsure).select("row.*")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; only the sets of documents in ``pairs`` are made."""
    pairs = written(pairs, "candidate-pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    def packed(batches):
        hashes = WordHashes()
        for batch in in_turn(batches):
            sets = (shingle_hashes(t.as_py() or "", hashes, size).view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(sets), pa.binary())], ["id", "kept"])

    def compared(batches):
        unpack = lambda b: np.pad(np.frombuffer(b, np.uint8).reshape(-1, KEPT_BYTES), ((0, 0), (0, 8 - KEPT_BYTES))).view(np.uint64).ravel()
        for batch in in_turn(batches):
            good, last, x = [], None, None
            for a, p, q in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, x = a, unpack(p.as_buffer())
                y = unpack(q.as_buffer())
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = _may_be_in(docs.select("id", "text"), "id", ids).where("maybe").drop("maybe")
    sets = written(texts.join(ids, "id", "left_semi").mapInArrow(packed, "id bigint, kept binary"), "compared-sets")
    left, right = (sets.select(F.col("id").alias(i), F.col("kept").alias(k)) for i, k in (("a", "x"), ("b", "y")))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(compared, "a bigint, b bigint")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n, component) for each row of ``docs`` (id bigint, text string).

    Texts are linked when their sets of ``size``-word shingles, as written but for
    the case of A to Z, have a Jaccard similarity of ``percent`` hundredths or more.
    The component is the smallest id that links reach. Null and empty texts have
    no shingles and stay alone. Rows with equal ids count as one document's
    texts; their null ids must be filled by the caller. An empty table gives an
    empty result.
    """
    sets = written(shingle_sets(docs, size, percent), "shingle-sets")
    equal = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    members = sets.select("id", "n", "digest").join(equal, "digest", "left").select("id", "n", F.coalesce("first", "id").alias("first"))
    members = written(members, "equal-sets")
    others = members.where("id <> first").select("id").distinct().join(members.where("id = first"), "id", "left_anti")
    firsts = without_ids(sets, "id", others)
    tokens = firsts.select("id", "n", "asked", F.posexplode("prefix").alias("at", "token"))

    # The document in which a shingle comes earliest has the fewest rare shingles of its own, and resembles most others.
    centre = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders"), F.min(F.struct("at", "id", "n")).alias("c")).where("holders > 1")
    shared = written(tokens.join(centre, "token"), "shared-shingles")
    within = lambda n, m, at, most: F.col(at) < F.col(n) - least_overlap(F.col(n), F.col(m), percent) + most
    sized = lambda n, m: (100 * F.least(n, m) >= percent * F.greatest(n, m))
    marks = lambda i: sets.select(F.col("id").alias(i), *[F.col(f"m{k}").alias(f"{i}{k}") for k in range(MARKS)])
    apart = lambda i, j: sum((F.bit_count(F.col(f"{i}{k}").bitwiseXOR(F.col(f"{j}{k}"))) for k in range(1, MARKS)), F.bit_count(F.col(f"{i}0").bitwiseXOR(F.col(f"{j}0"))))
    close = lambda i, j, n, m: apart(i, j) <= F.col(n) + F.col(m) - 2 * least_overlap(F.col(n), F.col(m), percent)

    to_centre = shared.select(F.col("id").alias("a"), "n", "at", F.col("c.id").alias("b"), F.col("c.n").alias("m"), F.col("c.at").alias("bt")).where("a <> b")
    to_centre = to_centre.where(sized("n", "m") & within("n", "m", "at", MOST_MATCHES) & within("m", "n", "bt", MOST_MATCHES)).select("a", "b", "n", "m").distinct()
    near = to_centre.join(marks("b"), "b").join(marks("a"), "a").where(close("a", "b", "n", "m")).select("a", "b", apart("a", "b").alias("apart"))
    near = written(near, "near-centres")
    # One link is enough to join a component, so each document meets its nearest centre first.
    nearest = near.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("c")).select("a", F.col("c.b").alias("b"))
    joined = written(connected_components(_linked(nearest, docs, size, percent)), "joined")

    # What is left are documents of different components: those near further centres, and those that share prefix
    # shingles with each other. Their shingles' centres have met them all.
    component = lambda i, c: joined.select(F.col("id").alias(i), F.col("component").alias(c))
    still = near.join(nearest, ["a", "b"], "left_anti").join(component("a", "ca"), "a", "left").join(component("b", "cb"), "b", "left")
    still = still.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
    placed = shared.where("holders > 2 and id <> c.id").drop("c", "holders").join(component("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_tokens = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(mixed_tokens.select("token"), "token").withColumnRenamed("id", "a").join(marks("a"), "a")
    placed = written(placed, "different-components")
    other = placed.select("token", *[F.col(c).alias(f"{c}2") for c in ("n", "asked", "at", "component")], F.col("a").alias("b"), *[F.col(f"a{k}").alias(f"b{k}") for k in range(MARKS)])
    asked = F.least("asked", "asked2")
    met = placed.join(
        other,
        (placed["token"] == other["token"]) & (F.col("component") < F.col("component2")) & sized("n", "n2")
        & within("n", "n2", "at", asked) & within("n2", "n", "at2", asked) & close("a", "b", "n", "n2"),
    )
    pairs = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("found"), F.min(asked).alias("asked")).where("found >= asked")
    more = _linked(pairs.select("a", "b").union(still).distinct(), docs, size, percent)
    all_links = written(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more), "all-links")
    groups = connected_components(all_links)
    return members.join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", "n", F.coalesce("component", "first").alias("component"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each group of near copies.

    Documents with a null doc_id are kept.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    found = near_copies(known.select(F.col("doc_id").cast("bigint").alias("id"), "text"))
    copies = written(found.where("id <> component").select("id").distinct(), "near-copies")
    return without_ids(docs, "doc_id", copies)


def run_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's set size and the smallest doc_id that near-copy links reach from it."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return near_copies(docs, size=3, percent=90).select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))
