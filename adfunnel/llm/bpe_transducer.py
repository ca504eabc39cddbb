"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

A tokenizer's merges bound how far to the right a token can depend on its text.
That lookahead is computed from the merge list; a run of characters longer than
it is encoded window by window, and a token is emitted once nothing further on
can change it. Texts are read and hashed in blocks, so memory does not grow with
their length.

Handles tokenizer files of the kind "pattern split, byte alphabet, end-of-word
suffix": text is composed (NFC), lower-cased and split by a pattern that drops
white space.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read_documents, white_space_chunks

#: Words whose ids one Python worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 600_000
BLOCK = 8192


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after a token that decide it, whatever follows them.

    When two texts differ from some symbol on, a merge can carry the difference
    to the left only if its right part starts where an earlier merge had carried
    it. Following the merges in order gives the furthest a difference can travel.
    """
    size = lambda s: len(s.removesuffix(suffix) if suffix else s)
    reach: dict[str, int] = {}  # by the left part of a merge: how far a difference has come once it starts there
    spine: dict[str, str] = {}  # the left part each merged symbol was made from
    longest = 0
    for left, right in merges:
        come, part = 0, right
        while part is not None:
            come = max(come, reach.get(part, 0))
            part = spine.get(part)
        come += size(left)
        reach[left] = max(reach.get(left, 0), come)
        spine.setdefault(left + right, left)
        longest = max(longest, come)
    return longest + max((size(a + b) for a, b in merges), default=1)


class _Memory(dict):
    """A dictionary that computes missing values and starts afresh when it is full."""

    def __init__(self, compute, most: int = REMEMBERED_WORDS):
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class BpeTransducer:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or split["type"] != "Split" or not split["invert"]:
            raise ValueError(f"{path}: not a BPE file that splits by a pattern")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m) for m in model["merges"]]
        self.ranks = {m: i for i, m in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_level = (spec["decoder"] or {}).get("type") == "ByteLevel"
        self.alphabet = byte_alphabet()
        self._pattern = regex.compile(split["pattern"]["Regex"])
        self._specials = re.compile("|".join(f"({re.escape(t)})" for t in self.special)) if self.special else None
        size = max(*self.vocab.values(), *self.special.values()) + 1
        self.tokens = [""] * size
        for token, i in chain(self.vocab.items(), self.special.items()):
            self.tokens[i] = token
        self._words = _Memory(lambda w: tuple(self._stream(w)))
        self._chunks = _Memory(lambda c: tuple(self._chunk(c)))

    def _merge(self, symbols: list[str]) -> list[str]:
        """Applies merges, best rank first and from the left, until none is left."""
        rank_of = self.ranks.get
        while len(symbols) > 1:
            best, at, left = 1 << 60, -1, symbols[0]
            for i, right in enumerate(islice(symbols, 1, None)):
                rank = rank_of((left, right), best)
                if rank < best:
                    best, at = rank, i
                left = right
            if at < 0:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stream(self, word: str) -> Iterator[int]:
        """Ids of one run of characters, emitted as they become stable."""
        data, start = word.encode(), 0
        while start < len(data):
            stop = min(len(data), start + 2 * self.lookahead)
            symbols = [self.alphabet[b] for b in data[start:stop]]
            last = stop == len(data)
            if last:
                symbols[-1] += self.suffix
            for token in self._merge(symbols):
                if not last and start > stop - self.lookahead:
                    break
                if token in self.vocab:
                    yield self.vocab[token]
                start += len(token.removesuffix(self.suffix)) if last and self.suffix else len(token)
            if last:
                return

    def _chunk(self, chunk: str) -> Iterator[int]:
        """Ids of text without white space."""
        for part in self._specials.split(chunk) if self._specials else [chunk]:
            if part in self.special:
                yield self.special[part]
            elif part:
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                for word in self._pattern.findall(plain.lower()):
                    yield from self._words[word]

    def encode(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, block by block."""
        chunks = white_space_chunks(text)
        for i in range(0, len(chunks), BLOCK):
            yield list(chain.from_iterable(map(self._chunks.__getitem__, chunks[i : i + BLOCK])))

    def decode(self, blocks: Iterator[list[int]]) -> Iterator[str]:
        """Text of blocks of ids, piece by piece.

        Without a decoder in the file, tokens are set apart by blanks. With a
        byte-level one, bytes of an unfinished character wait for the next block.
        """
        if not self.byte_level:
            gap = ""
            for ids in blocks:
                if ids:
                    yield gap + " ".join(map(self.tokens.__getitem__, ids))
                    gap = " "
            return
        byte_of = {c: b for b, c in enumerate(self.alphabet)}
        pending = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            yield pending.decode(b"".join(self.tokens[i].encode() if self.tokens[i] in self.special else bytes(map(byte_of.__getitem__, self.tokens[i])) for i in ids))
        yield pending.decode(b"", True)


_loaded: dict[str, BpeTransducer] = {}


def transducer(path: str) -> BpeTransducer:
    """The transducer of a file, loaded once per Python process."""
    if path not in _loaded:
        _loaded[path] = BpeTransducer(path)
    return _loaded[path]


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them.

    A null or empty text has no tokens and the digest of nothing. Rows are
    independent of each other, so repeated rows give repeated results.
    """

    def digests(batches):
        bpe = transducer(tokenizer_file)
        digits = [str(i) for i in range(len(bpe.tokens))]
        for batch in batches:
            out = []
            for text in batch.column(1):
                count, ids_hash, text_hash, gap = 0, hashlib.sha256(), hashlib.sha256(), b""

                def hashed(blocks):
                    nonlocal count, gap
                    for ids in blocks:
                        if ids:
                            ids_hash.update(gap + " ".join(map(digits.__getitem__, ids)).encode())
                            gap, count = b" ", count + len(ids)
                            yield ids

                for piece in bpe.decode(hashed(bpe.encode(text.as_py() or ""))):
                    text_hash.update(piece.encode())
                out.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
            counts, ids, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_bpe_transducer(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; the tokenizer file defaults to one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_documents(spark, data_dir), path).withColumnRenamed("id", "doc_id")
