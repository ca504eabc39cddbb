"""Packing token sequences by column generation for the cutting-stock problem.

Documents are tokenized and cut at the sequence length. The histogram of piece
lengths, of bounded size, goes to the driver. There a linear program over packing
patterns is solved, with a knapsack dynamic program that prices new patterns. The
rounded patterns say which ranks of each length class fill which sequences, and
Spark gives every piece its place by its rank.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe_transducer import byte_alphabet
from .piece_rounds import REMEMBERED_CHARACTERS, PairTable, PieceRounds
from .text import in_turn, read_documents, written

SEQUENCE_TOKENS = 4096
#: End-of-document id appended to each document.
END_OF_DOCUMENT = 2
#: Lengths up to this are classes of their own; longer classes are one part in this many wide.
FINE = 64
#: Column generation ends within this share of the fewest sequences that could hold all tokens, or when no pattern helps.
TOLERANCE = 5e-3
#: Documents whose words are encoded together.
DOCUMENTS_AT_ONCE = 256
#: Words merged in the same rounds, whose arrays then stay small.
WORDS_AT_ONCE = 1 << 13
#: Latin letters that are one character each, in the form that the tokenizer gives them.
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: A letter and a plain stop, between which texts are cut.
WORD_AND_STOP = re.compile("[A-Za-z][.,;:!?]")


def _bytes_in(characters: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of ``characters``."""
    return np.isin(np.arange(256), list(characters))


IS_BLANK, IS_STOP, IS_LETTER = _bytes_in(b" \t\n\v\f\r"), _bytes_in(b".,;:!?"), _bytes_in(string.ascii_letters.encode())


def text_chunks(texts: pa.Array, cut_at_stops: bool) -> tuple[pa.StringArray, np.ndarray]:
    """What stands between ASCII white space in ``texts`` (no nulls), all in one array, and where each text's chunks start and end in it.

    With ``cut_at_stops`` a stop behind a letter starts a chunk of its own, so that
    a word is the same chunk with and without it.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    solid = ~IS_BLANK[data]
    starts = np.ones(len(data) + 1, bool)
    starts[1:-1] = ~solid[:-1]
    if cut_at_stops:
        starts[1:-1] |= IS_STOP[data[1:]] & IS_LETTER[data[:-1]]
    starts[ends] = True
    first = np.flatnonzero(starts[:-1][solid]).astype(np.int32)
    before = np.append(0, np.cumsum(solid, dtype=np.int32))[ends]
    body = data[solid]
    chunks = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(first, np.int32(len(body)))), pa.py_buffer(body))
    return chunks, np.searchsorted(first, before)


def length_classes(capacity: int) -> list[int]:
    """Largest length of each class, ascending; the last is the capacity."""
    widths = [1]
    while widths[-1] < capacity:
        widths.append(min(capacity, widths[-1] + max(1, widths[-1] // FINE)))
    return widths


def _best_pattern(widths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, dict[int, int]]:
    """The most valuable pattern within the capacity: an unbounded knapsack, items taken in doubling bundles."""
    best = np.zeros(capacity + 1)
    steps = []
    for i in np.flatnonzero(values > 1e-12):
        bundle = 1
        while bundle * widths[i] <= capacity:
            w = int(bundle * widths[i])
            more = best[: capacity + 1 - w] + bundle * values[i]
            taken = more > best[w:] + 1e-12
            best[w:] = np.where(taken, more, best[w:])
            steps.append((int(i), bundle, w, taken))
            bundle *= 2
    room, pattern = capacity, Counter()
    for i, bundle, w, taken in reversed(steps):
        if room >= w and taken[room - w]:
            pattern[i] += bundle
            room -= w
    return float(best[capacity]), dict(pattern)


def solve_patterns(demand: dict[int, int], widths: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (class -> pieces in a sequence) and how often each is used, covering ``demand`` (class -> pieces) exactly.

    A revised simplex method over the classes in demand; what rounding down
    leaves over is packed largest piece first.
    """
    classes = sorted(c for c, n in demand.items() if n)
    if not classes:
        return []
    size = np.array([widths[c] for c in classes])
    need = np.array([demand[c] for c in classes], float)
    patterns = [{i: int(capacity // w)} for i, w in enumerate(size)]
    inverse = np.diag([1.0 / p[i] for i, p in enumerate(patterns)])
    used = inverse @ need
    costs = np.ones(len(classes))  # a pattern costs one sequence, a surplus piece nothing
    fewest = need @ size / capacity
    for _ in range(3 * len(classes)):
        if costs @ used <= (1 + TOLERANCE) * fewest:
            break
        prices = costs @ inverse
        if prices.min() < -1e-9:
            worst = int(prices.argmin())
            value, entering, column = 2.0, {worst: -1}, -inverse[:, worst]
        else:
            value, entering = _best_pattern(size, prices, capacity)
            column = inverse[:, list(entering)] @ np.array(list(entering.values()), float)
        if value <= 1 + 1e-6:
            break
        ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        leaving = int(ratio.argmin())
        if not np.isfinite(ratio[leaving]):
            break
        step = ratio[leaving]
        used = np.maximum(used - step * column, 0)
        used[leaving] = step
        pivot = inverse[leaving] / column[leaving]
        inverse -= np.outer(column, pivot)
        inverse[leaving] = pivot
        patterns[leaving], costs[leaving] = entering, float(min(entering.values()) > 0)
    left = need.astype(np.int64)
    chosen = []
    for p, x in sorted(zip(patterns, used), key=lambda t: -t[1]):
        if min(p.values()) > 0:
            n = min([int(x + 1e-6), *(int(left[i]) // k for i, k in p.items())])
            if n:
                chosen.append((p, n))
                for i, k in p.items():
                    left[i] -= n * k
    while left.any():
        room, p = capacity, {}
        for i in range(len(classes) - 1, -1, -1):
            if k := min(int(left[i]), room // int(size[i])):
                p[i], room = k, room - k * int(size[i])
        n = min(int(left[i]) // k for i, k in p.items())
        chosen.append((p, n))
        for i, k in p.items():
            left[i] -= n * k
    return [({classes[i]: k for i, k in p.items()}, n) for p, n in chosen]


class _WordMerges(PieceRounds):
    """Merge rounds for words of Latin letters, for tokenizer files with a byte alphabet and word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.size = max(vocab.values()) + 1
        self.inside, self.last = (np.array([vocab[c + e] for c in byte_alphabet()]) for e in ("", end))
        self.width = self.size + 0x110000
        left, right, made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64).T
        key = left * self.width + right
        order = np.argsort(key)
        self.keys, self.made, self.rank = key[order], made[order], order
        self.pairs = PairTable(self.keys)
        made_at = np.full(self.size, -1)
        made_at[made] = np.arange(len(made))
        self.hasty = np.zeros(self.size, bool)
        for part in (left, right):
            self.hasty[part[np.arange(len(made)) <= made_at[part]]] = True

    def ids(self, words: list[str], id_type: str) -> list[bytes]:
        """The ids of each word as bytes."""
        spelt = [w.encode() for w in words]
        lengths = np.fromiter(map(len, spelt), np.int64, len(spelt))
        data, last = np.frombuffer(b"".join(spelt), np.uint8), np.cumsum(lengths) - 1
        symbols = self.inside[data]
        symbols[last] = self.last[data[last]]
        symbols, ends = self.rounds(symbols, lengths)
        data, width = symbols.astype(id_type).tobytes(), np.dtype(id_type).itemsize
        return [data[width * a : width * b] for a, b in zip([0, *ends], ends)]


class _ChunkIds(dict):
    """Little-endian ids, as bytes, of parts of a text without white space.

    Words of Latin letters are merged in vectorised rounds; the tokenizer's library
    encodes all else, many parts at a time.
    """

    def __init__(self, tokenizer_file: str):
        # Spark runs a task on each core, so threads of the library's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = special[0] if special else (None, None)
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.merges = _WordMerges(tokenizer_file)
        self.room = REMEMBERED_CHARACTERS
        self.cut_at_stops = not any(WORD_AND_STOP.search(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; every distinct chunk is looked up once."""
        chunks, bounds = text_chunks(texts, self.cut_at_stops)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[bounds]
        data = memoryview(ids.buffers()[2] or b"")
        return (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))

    def learn(self, chunks: list[str]) -> None:
        """Encodes the chunks, all different, that are not known yet."""
        new = [c for c in chunks if c not in self]
        self.room -= sum(map(len, new))
        if self.room < 0:
            self.clear()
            new = chunks
            self.room = REMEMBERED_CHARACTERS - sum(map(len, new))
        words, others = [], []
        for c in new:
            (words if LATIN_WORD.fullmatch(c) else others).append(c)
        if words:
            lower = list({w.lower() for w in words})
            ids = {}
            for part in (lower[i : i + WORDS_AT_ONCE] for i in range(0, len(lower), WORDS_AT_ONCE)):
                ids.update(zip(part, self.merges.ids(part, self.id_type)))
            self.update((w, ids[w.lower()]) for w in words)
        # Encoding parts together, set apart by a special token, costs a third of encoding each alone.
        apart = [c for c in others if not self.mark or self.mark in c]
        joined = [c for c in others if self.mark and self.mark not in c]
        groups = [joined[i : i + 512] for i in range(0, len(joined), 512)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([self.mark.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids)
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
            for c, start, end in zip(group, np.append(0, ends + 1), ends):
                self[c] = ids[start:end].astype(self.id_type).tobytes()
        for c in apart:
            self[c] = np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, self.id_type).tobytes()


_encoders: dict[str, _ChunkIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, start, length, doc_tokens, ids_crc32, ids, and class, task and rank for packing.

    ``ids`` are little-endian, in 16 bits each if all ids of the tokenizer fit and else
    in 32; ``ids_crc32`` is that of the 32-bit form.

    The tokenizer must work on text between white space independently, as files
    that drop white space do. A null text counts as empty.
    """
    class_of = np.searchsorted(length_classes(capacity), np.arange(capacity + 1)).tolist()

    def cut(batches):
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = _ChunkIds(tokenizer_file)
        encoder, task, seen = _encoders[tokenizer_file], TaskContext.get().partitionId(), Counter()
        end = np.array([END_OF_DOCUMENT], encoder.id_type).tobytes()
        width = len(end)
        for whole in in_turn(batches):
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                texts = encoder.encode(batch.column(1).fill_null(""))
                rows, columns = [], [[] for _ in range(8)]
                for row, ids in enumerate(texts):
                    ids += end
                    tokens = len(ids) // width
                    for start in range(0, tokens, capacity):
                        length = min(capacity, tokens - start)
                        kind = class_of[length]
                        rows.append(row)
                        piece = ids[width * start : width * (start + length)]
                        crc = zlib.crc32(np.frombuffer(piece, encoder.id_type).astype("<u4"))
                        for c, v in zip(columns, (start, length, tokens, crc, piece, kind, task, seen[kind])):
                            c.append(v)
                        seen[kind] += 1
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, columns, types)],
                    ["id", "start", "length", "doc_tokens", "ids_crc32", "ids", "class", "task", "rank"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary, class int, task int, rank bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Two tables: the written pieces with their ids, and each piece's place.

    Places hold id, start, length, doc_tokens, ids_crc32, sequence_id, offset, and
    (task, class, rank), the key of the piece. Every token of every document lies
    in exactly one piece, repeated documents included. An empty table gives empty
    tables.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer_file, id_col, text_col, capacity), "token-pieces")
    narrow = pieces.drop("ids")
    counts = narrow.groupBy("class", "task").count()
    demand = {r["class"]: r["n"] for r in counts.groupBy("class").agg(F.sum("count").alias("n")).collect()}
    spans, first, sequence = [], defaultdict(int), 0
    for pattern, times in solve_patterns(demand, length_classes(capacity), capacity):
        for c, k in pattern.items():
            spans.append((c, first[c], first[c] + k * times, k, sequence))
            first[c] += k * times
        sequence += times
    span = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(spans)), "array<array<bigint>>")).alias("s")).select(
        *[F.col("s")[i].alias(n) for i, n in enumerate(("class", "first", "last", "each", "sequence"))]
    )
    before = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("class", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = narrow.join(base, ["class", "task"]).withColumn("at", F.col("base") + F.col("rank"))
    placed = ranked.join(span, (ranked["class"] == span["class"]) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("last"))).select(
        "id", "start", "length", "doc_tokens", "ids_crc32", "task", ranked["class"], "rank",
        (F.col("sequence") + F.floor((F.col("at") - F.col("first")) / F.col("each"))).alias("sequence_id"),
    )
    earlier = Window.partitionBy("sequence_id").orderBy("class", "task", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return pieces, placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, tokens, ids (little-endian, as in the pieces) and the ids of the documents in them, in order."""
    key = ["task", "class", "rank"]
    parts = places.select(*key, "id", "sequence_id", "offset", "length").join(pieces.select(*key, "ids"), key)
    in_order = F.sort_array(F.collect_list(F.struct("offset", "length", "id", "ids"))).alias("parts")
    grouped = parts.groupBy("sequence_id").agg(in_order)
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["length"]).alias("tokens"),
        joined.alias("ids"),
        F.transform("parts", lambda p: p["id"]).alias("doc_ids"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_cutting_stock(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    _, places = pack_documents(read_documents(spark, data_dir), tokenizer_file or default_tokenizer())
    return places.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
