"""Byte-pair encoding of whole texts in vectorised rounds, for SentencePiece models.

A text becomes one string in which blanks are marks, cut into words at places that
no piece of the vocabulary reaches across, so that each word is encoded on its own.
Many words are encoded at once. All their symbols lie in one flat array; in each
round every word finds the best rank among its neighbouring pairs, merges that pair
wherever it occurs, from the left, and the array is compacted. Words without a pair
left leave the array, and the rounds end when it is empty. Each Python worker remembers the words it has seen.

Handles BPE models with byte fallback that leave texts as they are but for a blank
put in front.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read_documents

MARK = "▁"
#: Latin letters, as ranges of a pattern.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
NO_RANK = np.iinfo(np.int64).max
#: Characters of the words one Python worker remembers; beyond them its memory starts afresh.
REMEMBERED_CHARACTERS = 4_000_000
#: Characters encoded together, and the longest part of a text that is split into words at once.
BLOCK = 1 << 19

# Like the model's own decoder: one sign for each byte that belongs to no character.
codecs.register_error("sign-per-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PairTable:
    """Finds many keys at once in an array of distinct ones, by hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, (8 * len(keys)).bit_length())
        self.places = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.places[slot] < 0
            self.places[slot[free]] = left[free]
            lost = self.places[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & (len(self.places) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or of any other one if it is not there."""
        slot = self._slots(keys)
        found = self.places[slot]
        again = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(again):
            slot[again] = (slot[again] + 1) & (len(self.places) - 1)
            found[again] = self.places[slot[again]]
            again = again[(found[again] >= 0) & (self.keys[found[again]] != keys[again])]
        return found


class PieceRounds:
    """Encoder and decoder of one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("  a 　ﬁ") != f"{MARK * 3}a{MARK}　ﬁ":
            raise ValueError(f"{path}: texts are normalised, which is not supported")
        size = len(model)
        pieces = [model.id_to_piece(i) for i in range(size)]
        hidden = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        byte = [model.is_byte(i) for i in range(size)]
        self.symbol = {p: i for i, p in enumerate(pieces) if not hidden[i] and not byte[i]}
        self.byte_ids = [i for i in range(size) if byte[i]]
        if len(self.byte_ids) != 256 or any(re.search(f"[^{MARK}]{MARK}", p) for p in self.symbol):
            raise ValueError(f"{path}: not a model with byte fallback whose pieces keep to words")
        self.size = size
        self.bytes_of = [b"" if hidden[i] else bytes([int(p[3:5], 16)]) if byte[i] else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]

        # Ranks: 0 for the best score; pieces of one score share a rank.
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        # Every way to put a piece together from two symbols. Characters without a piece are symbols too.
        symbol = lambda s: self.symbol.get(s, size + ord(s) if len(s) == 1 else None)
        ways = ((symbol(p[:k]), symbol(p[k:]), i) for p, i in self.symbol.items() for k in range(1, len(p)))
        left, right, made = np.array([w for w in ways if w[0] is not None and w[1] is not None], np.int64).T
        self.width = size + 0x110000
        order = np.argsort(left * self.width + right)
        self.keys, self.made = (left * self.width + right)[order], made[order]
        self.pairs = PairTable(self.keys)
        self.rank = rank[self.made]
        # A piece is hasty if a pair that it opens may come before the next place where the piece occurs.
        self.hasty = np.zeros(size, bool)
        for part in (left, right):
            known = part < size
            early = rank[made[known]] <= rank[part[known]]
            self.hasty[part[known][early]] = True

        # Words end where letters meet other characters, if no piece of the vocabulary reaches across.
        words = f" *[{LETTERS}]+| *[^{LETTERS} ]+| +"
        if any(len(re.findall(words, p.replace(MARK, " "))) > 1 for p in self.symbol):
            words = " +[^ ]*|[^ ]+"
        # A long run of blanks starts with the longest piece of blanks; cut there, its parts stay short.
        widest = max((len(p) for p in self.symbol if not p.strip(MARK)), default=1)
        if self.merge([" " * (3 * widest)])[0][0] == self.symbol.get(MARK * widest):
            words = f" {{{widest}}}(?= {{{widest}}})|{words}"
        self.words = re.compile(words)
        self.known: dict[str, tuple[int, ...]] = {}
        self.room = REMEMBERED_CHARACTERS

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word, all encoded in the same rounds."""
        symbols, ends = self.merged(words)
        ids = symbols.tolist()
        return [self._with_bytes(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def merged(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The symbols that are left of all words, one word after the other, and where each word ends."""
        codes = {c: self.symbol.get(c, self.size + ord(c)) for c in set().union(*words)}
        codes[" "] = self.symbol.get(MARK, self.size + ord(MARK))
        symbols = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.int64)
        return self.rounds(symbols, np.fromiter(map(len, words), np.int64, len(words)))

    def rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """What :meth:`merged` returns, for words given as their symbols, one word after the other, and their lengths."""
        words, word = len(lengths), np.repeat(np.arange(len(lengths)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = np.full(len(symbols), -1)
            key[:-1] = np.where(word[1:] == word[:-1], symbols[:-1] * self.width + symbols[1:], -1)
            found = self.pairs.find(key)
            rank = np.where(self.keys[found] == key, self.rank[found], NO_RANK)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == NO_RANK
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, found, rank, best = (a[~over] for a in (symbols, word, found, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            made = self.made[found[at]]
            first = np.r_[True, word[at[1:]] != word[at[:-1]]]
            # Of places that overlap, every second one is merged, starting from the left.
            chained = np.r_[False, np.diff(at) == 1]
            place = np.arange(len(at))
            merged = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0
            merged &= first | ~self.hasty[made]
            symbols[at[merged]] = made[merged]
            left = np.ones(len(symbols), bool)
            left[at[merged] + 1] = False
            symbols, word = symbols[left], word[left]
        word, symbols = (np.concatenate(a) for a in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.cumsum(np.bincount(word, minlength=words)).tolist()

    def _with_bytes(self, symbols: list[int]) -> tuple[int, ...]:
        """Ids of symbols, those without a piece spelt in bytes."""
        if max(symbols) < self.size:
            return tuple(symbols)
        spelt = lambda s: [s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()]
        return tuple(chain.from_iterable(map(spelt, symbols)))

    def learn(self, words: set[str]) -> None:
        """Encodes the words that are not known yet."""
        new = [w for w in words if w not in self.known]
        self.room -= sum(map(len, new))
        if self.room < 0:
            self.known.clear()
            new = list(words)
            self.room = REMEMBERED_CHARACTERS - sum(map(len, new))
        if new:
            self.known.update(zip(new, self.merge(new)))

    def split(self, text: str) -> Iterator[list[str]]:
        """The words of a text, blanks in front of them included, in blocks."""
        text = f" {text}".replace(MARK, " ") if text else ""
        start = 0
        while start < len(text):
            cut = re.compile("(?<! ) ").search(text, start + BLOCK) if start + BLOCK < len(text) else None
            end = cut.start() if cut else len(text)
            yield self.words.findall(text, start, end)
            start = end

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[int, list[int]]]:
        """(number of the text, ids) in order; a long text comes in several parts, an empty one in none."""
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def encoded():
            self.learn(set(chain.from_iterable(w for _, w in waiting)))
            for i, words in waiting:
                yield i, list(chain.from_iterable(map(self.known.__getitem__, words)))

        for i, text in enumerate(texts):
            for words in self.split(text):
                waiting.append((i, words))
                held += sum(map(len, words))
                if held >= BLOCK:
                    yield from encoded()
                    waiting, held = [], 0
        yield from encoded()

    def decoder(self):
        """A function that turns successive ids of one text into text; None ends it."""
        pending = codecs.getincrementaldecoder("utf-8")("sign-per-byte")
        started = False

        def decode(ids: list[int] | None) -> str:
            nonlocal started
            if ids is None:
                return pending.decode(b"", True)
            data = b"".join(map(self.bytes_of.__getitem__, ids))
            if data and not started:
                started = True
                first = next(i for i in ids if self.bytes_of[i])
                if data[:1] == b" " and first not in self.byte_ids:
                    data = data[1:]
            return pending.decode(data)

        return decode


_loaded: dict[str, PieceRounds] = {}


def piece_rounds(path: str) -> PieceRounds:
    """The encoder of a model file, loaded once per Python process."""
    if path not in _loaded:
        _loaded[path] = PieceRounds(path)
    return _loaded[path]


class _Digest:
    """Running digests of one text's ids and of the text decoded from them."""

    def __init__(self, decoder):
        self.count, self.ids, self.text, self.decode = 0, hashlib.sha256(), hashlib.sha256(), decoder

    def add(self, ids: list[int], digits: list[str]) -> None:
        self.ids.update((b"," if self.count else b"") + ",".join(map(digits.__getitem__, ids)).encode())
        self.text.update(self.decode(ids).encode())
        self.count += len(ids)

    def result(self) -> tuple[int, str, str]:
        self.text.update(self.decode(None).encode())
        return self.count, self.ids.hexdigest(), self.text.hexdigest()


def piece_ids(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, ids): each document's ids, a long text in several parts numbered from 0.

    A null or empty text gives no row. Rows are independent of each other, so
    repeated rows give repeated results; other columns are not read.
    """

    def encoded(batches):
        model = piece_rounds(model_file)
        for batch in batches:
            last, part = None, 0
            for i, ids in model.encode_all(t.as_py() or "" for t in batch.column(1)):
                last, part = i, part + 1 if i == last else 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int32()))], ["id", "part", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, part int, ids array<int>")


def piece_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them.

    A null or empty text has no tokens and the digest of nothing. Rows are
    independent of each other, so repeated rows give repeated results, an empty
    table gives an empty one, and other columns are not read.
    """

    def digests(batches):
        model = piece_rounds(model_file)
        digits = [str(i) for i in range(model.size)]
        for batch in batches:
            out: list[tuple[int, str, str]] = []
            nothing = _Digest(model.decoder()).result()
            open_row, digest = -1, None
            for i, ids in model.encode_all(t.as_py() or "" for t in batch.column(1)):
                if i != open_row:
                    if digest:
                        out.append(digest.result())
                    out += [nothing] * (i - len(out))
                    open_row, digest = i, _Digest(model.decoder())
                digest.add(ids, digits)
            if digest:
                out.append(digest.result())
            out += [nothing] * (batch.num_rows - len(out))
            counts, ids, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_piece_rounds(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; the model file defaults to one in TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read_documents(spark, data_dir), path).withColumnRenamed("id", "doc_id")
