"""Removal of passages that recur anywhere in the documents.

A window of consecutive words that also starts elsewhere is removed wherever it
occurs. Each window is named by its anchor, the short phrase in it with the
smallest hash, which is the same wherever the window occurs. Anchors are counted
first. Where one recurs with the same surroundings, so do all its windows; only
where surroundings differ are single windows compared. Documents are then
dealt into shards. Each shard gets every confirmed phrase once, from one place,
compiles them into an Aho-Corasick automaton and streams all its documents through
it to locate every occurrence.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .prefix_join import WordHashes, mixed
from .text import read_documents, written

#: Words of a window, and of the anchor phrase inside it.
WINDOW, PHRASE = 35, 8
#: Places an anchor can take in its window.
PLACES = WINDOW - PHRASE + 1
#: Words of the documents in one shard, about.
SHARD_WORDS = 1_500_000

_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += words[k : k + n] * _POWERS[k]
    return mixed(out)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a document: its position, its hash, its first window and its number of windows."""
    phrases = run_hashes(words, PHRASE)
    if len(phrases) < PLACES:
        return (np.empty(0, np.int64),) * 4
    lowest = np.lib.stride_tricks.sliding_window_view(phrases, PLACES).argmin(axis=1) + np.arange(len(phrases) - PLACES + 1)
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    at = lowest[first]
    return at, phrases[at], first, np.diff(np.append(first, len(lowest)))


def anchor_table(texts: DataFrame) -> DataFrame:
    """One row per anchor of each text (key, text): its phrase, its number of windows and the digest of its surroundings.

    ``before`` is how many words the first window starts ahead of the anchor.
    """

    def found(batches):
        hashes = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                parts = [[] for _ in range(6)]
                for row, text in enumerate(batch.column(1)):
                    words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                    at, phrase, first, count = anchors(h)
                    if not len(at):
                        continue
                    windows = run_hashes(h, WINDOW)
                    # The windows of an anchor together are the run of words from the first to the end of the last.
                    sums = np.add.reduceat(windows * (np.arange(len(windows), dtype=np.uint64) - np.repeat(first, count).astype(np.uint64) + _ONE), first)
                    for part, values in zip(parts, (np.full(len(at), row), at, phrase, at - first, count, mixed(sums + (at - first).astype(np.uint64)))):
                        part.append(values)
                if not parts[0]:
                    continue
                rows, at, phrase, before, count, digest = map(np.concatenate, parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(at, pa.int32()), pa.array(phrase.view(np.int64)), pa.array(before, pa.int32()), pa.array(count, pa.int32()), pa.array(digest.view(np.int64))],
                    ["key", "at", "phrase", "before", "windows", "digest"],
                )

    return texts.select("key", "text").mapInArrow(found, "key bigint, at int, phrase bigint, before int, windows int, digest bigint")


def recurring_windows(table: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, at, mask, passage): anchors with recurring windows; bit i of the mask stands for the window that starts i words ahead.

    Anchors with the same phrase and surroundings have the same ``passage``.
    ``table`` holds the anchors of ``texts`` (key, text).
    """
    phrases = table.groupBy("phrase").agg(F.count(F.lit(1)).alias("all"), F.min("digest").alias("low"), F.max("digest").alias("high")).where("all > 1")
    phrases = written(phrases, "phrases")
    # Phrases that fill more than a quarter of a task: at most this many, so they are looked up in a broadcast.
    most = 4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = F.broadcast(phrases.where(F.col("all") * most > table.count()))
    counted = table.join(common, "phrase").unionByName(table.join(common, "phrase", "left_anti").join(phrases, "phrase"))
    every = F.expr("shiftleft(shiftleft(1, windows) - 1, before - windows + 1)").alias("mask")
    spots = written(counted.select("key", "at", every, F.col("digest").alias("passage"), F.expr("low = high").alias("alike")), "recurring-phrases")
    return spots.where("alike").drop("alike").union(without_single_windows(spots.where("not alike").drop("alike"), texts))


def without_single_windows(spots: DataFrame, texts: DataFrame) -> DataFrame:
    """``spots`` (key, at, mask, passage) without the windows that occur once among them."""

    def hashed(batches):
        hashes = WordHashes()
        for batch in batches:
            parts = [[] for _ in range(3)]
            for key, text, here in zip(*(batch.column(i) for i in range(3))):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                at, mask = (np.array([s[c] for s in here.as_py()], np.int64) for c in ("at", "mask"))
                row, ahead = np.nonzero(mask[:, None] >> np.arange(PLACES) & 1)
                at = at[row]
                for part, values in zip(parts, (np.full(len(at), key.as_py()), at * PLACES + ahead, run_hashes(h, WINDOW)[at - ahead].view(np.int64))):
                    part.append(values)
            if parts[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p), pa.int64()) for p in parts], ["key", "place", "window"])

    listed = spots.groupBy("key").agg(F.collect_list(F.struct("at", "mask")).alias("spots"))
    found = texts.join(listed, "key").select("key", "text", "spots").mapInArrow(hashed, "key bigint, place bigint, window bigint")
    once = found.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("place").alias("place")).where("n = 1")
    at, ahead = F.expr(f"cast(place div {PLACES} as int)").alias("at"), F.expr(f"shiftleft(1, cast(place % {PLACES} as int))")
    single = once.groupBy("key", at).agg(F.bit_or(ahead).alias("single"))
    return spots.join(single, ["key", "at"], "left").select("key", "at", F.expr("mask & ~coalesce(single, 0)").alias("mask"), "passage").where("mask <> 0")


def _mark(words: list[bytes], joined: bytes, automaton, recurring: dict, hashes: WordHashes) -> np.ndarray:
    """Which words lie in a recurring window, by streaming the text through the automaton."""
    covered = np.zeros(len(words) + 1, np.int32)
    hits = list(automaton.iter(joined.decode("latin-1")))
    if len(words) >= WINDOW and hits:
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        windows = run_hashes(h, WINDOW)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last_words = np.searchsorted(ends, [e for e, _ in hits])
        for last, (_, phrase) in zip(last_words.tolist(), hits):
            at = last - PHRASE + 1
            for ahead, window in recurring[phrase]:
                start = at - ahead
                if 0 <= start < len(windows) and windows[start] == window:
                    covered[start] += 1
                    covered[start + WINDOW] -= 1
    return np.cumsum(covered[:-1]) > 0


def without_recurring(docs: DataFrame) -> DataFrame:
    """``docs`` (id bigint, text string) with n_words, n_removed and the kept words joined by single blanks.

    Null and empty texts have no words. Repeated rows recur in each other, so all
    their windows are removed. An empty table gives an empty result.
    """
    # Rows with equal id and text share a key; the occurrences of both count.
    rows = docs.select("id", "text", F.xxhash64("id", "text").alias("key"))
    table = written(anchor_table(rows), "anchors")
    spots = recurring_windows(table, rows)
    words = table.agg(F.sum("windows")).first()[0] or 0
    shards = max(1, words // SHARD_WORDS + 1) * 4
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")

    def located(texts: pa.Table, spots: pa.Table) -> pa.Table:
        hashes, recurring, automaton = WordHashes(), {}, ahocorasick.Automaton()
        here: dict[int, list] = {}
        for key, at, mask in zip(*(spots.column(c).to_pylist() for c in ("key", "at", "mask"))):
            here.setdefault(key, []).append((at, mask))
        split = lambda t: (t or "").encode("utf-8", "surrogatepass").split()
        for key, text in zip(texts.column("key").to_pylist(), texts.column("text")):
            if key in here:
                words = split(text.as_py())
                windows = run_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), WINDOW)
                for at, mask in here.pop(key):
                    phrase = b" " + b" ".join(words[at : at + PHRASE]) + b" "
                    known = recurring.setdefault(phrase, set())
                    known.update((ahead, int(windows[at - ahead])) for ahead in range(PLACES) if mask >> ahead & 1)
        for phrase in recurring:
            automaton.add_word(phrase.decode("latin-1"), phrase)
        if recurring:
            automaton.make_automaton()
        counts, removed, kept = [], [], []
        for text in texts.column("text"):
            words = split(text.as_py())
            counts.append(len(words))
            gone = _mark(words, b" " + b" ".join(words) + b" ", automaton, recurring, hashes) if recurring else np.zeros(len(words), bool)
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
        return pa.table([texts.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    # One place per shard stands for all others of a passage; the automaton finds those.
    samples = spots.groupBy(shard, "passage").agg(F.min(F.struct("key", "at", "mask")).alias("place")).select("shard", "place.*")
    dealt = rows.select("id", "text", "key", shard).groupBy("shard").cogroup(samples.groupBy("shard"))
    return dealt.applyInArrow(located, "id bigint, n_words bigint, n_removed bigint, kept_text string")


def run_phrase_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them recur in 35-word passages, and the digest of the rest."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return without_recurring(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
