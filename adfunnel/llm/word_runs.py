"""Periodic runs of words, found with a run-length grammar instead of suffix arrays.

A run is a stretch of consecutive words that repeats itself at least once with its
smallest period and that no neighbouring word extends.

The words of a batch of texts are numbered and compressed in turns: blocks of one
symbol become one symbol with a length, then pairs of symbols become one symbol.
Equal stretches are compressed alike but for a few symbols at their ends, so how far
two places of a text agree follows from few comparisons, from small symbols up to
large ones and down again. A run of period q holds a place that is a multiple of q
and agrees with the place q words on. All such places of all periods, n log n for n
words, are tested, and the exact extension of those that agree to both sides gives
the runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from collections import defaultdict
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words compressed into one grammar; a longer text has a grammar of its own.
BATCH_WORDS = 1 << 17
#: Pairs of places tested at once.
TESTED_PAIRS = 1 << 21


class Grammar:
    """Levels of symbols over one sequence, each level made of blocks or pairs of the one below."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.up: list[np.ndarray] = []
        self.down: list[np.ndarray] = []
        self._add(symbols)
        unused = int(symbols.max()) + 1 if len(symbols) else 0
        while len(self.levels[-1][0]) > 1:
            for compress in (self._blocks, self._pairs):
                unused = compress(unused)

    def _add(self, symbols: np.ndarray) -> None:
        """A new top level, with the number of equal symbols ahead of and behind each place."""
        n = len(symbols)
        change = np.r_[True, symbols[1:] != symbols[:-1], True] if n else np.array([True])
        edges = np.flatnonzero(change)
        place = np.arange(n + 1)
        ahead = edges[np.minimum(np.searchsorted(edges, place, side="right"), len(edges) - 1)] - place
        behind = place - edges[np.maximum(np.searchsorted(edges, place) - 1, 0)]
        self.levels.append((symbols, ahead, behind))

    def _replace(self, starts: np.ndarray, symbols: np.ndarray) -> None:
        """Puts a level on top whose symbols start at the places ``starts`` of the one below."""
        below = len(self.levels[-1][0])
        places = np.r_[starts, below]
        up = np.full(below + 1, -1)
        up[places] = np.arange(len(places))
        self.up.append(up)
        self.down.append(places)
        self._add(symbols)

    def _blocks(self, unused: int) -> int:
        """Makes each block of one symbol a symbol, named by the symbol and the length."""
        symbols = self.levels[-1][0]
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        if len(starts) == len(symbols):
            return unused
        lengths = np.diff(np.r_[starts, len(symbols)])
        new = symbols[starts].copy()
        long = lengths > 1
        names, new[long] = np.unique(new[long] * (len(symbols) + 1) + lengths[long], return_inverse=True)
        new[long] += unused
        self._replace(starts, new)
        return unused + len(names)

    def _pairs(self, unused: int) -> int:
        """Deals the symbols to two sides and makes each pair of a left and a right one a symbol."""
        symbols = self.levels[-1][0]
        if len(symbols) < 2:
            return unused
        for turn in count(len(self.levels)):
            side = ((symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
            rising, falling = side[:-1] < side[1:], side[:-1] > side[1:]
            pair = rising if rising.sum() >= falling.sum() else falling
            if pair.any():
                break
        at = np.flatnonzero(pair)
        new = symbols.copy()
        names, made = np.unique(symbols[at] * unused + symbols[at + 1], return_inverse=True)
        new[at] = made + unused
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        self._replace(np.flatnonzero(kept), new[kept])
        return unused + len(names)

    def agreement(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """For each i, how many words after (or before) places a[i] and b[i] are equal."""
        result = np.zeros(len(a), np.int64)
        # Queries by level: while they rise, they stay with the first place that both meet on the level above.
        rising = [np.arange(len(a)), a, b]
        falling: list[list[np.ndarray]] = [[] for _ in self.levels]
        for level in range(len(self.levels)):
            who, p, q = rising
            above: list[tuple[np.ndarray, ...]] = []
            while len(who):
                if level + 1 < len(self.levels):
                    pu, qu = self.up[level][p], self.up[level][q]
                    higher = (pu >= 0) & (qu >= 0)
                    above.append((who[higher], pu[higher], qu[higher]))
                    who, p, q = who[~higher], p[~higher], q[~higher]
                step = self._step(level, p, q, forward)
                stuck = step == 0
                falling[level].append((who[stuck], p[stuck], q[stuck]))
                move = step if forward else -step
                who, p, q = who[~stuck], (p + move)[~stuck], (q + move)[~stuck]
            rising = [np.concatenate(c) for c in zip(*above)] if above else [who, p, q]
        who = p = q = np.zeros(0, np.int64)
        for level in reversed(range(len(self.levels))):
            if falling[level]:
                more = [np.concatenate(c) for c in zip(*falling[level])]
                who, p, q = (np.concatenate(c) for c in zip((who, p, q), more))
            active = np.arange(len(who))
            while len(active):
                step = self._step(level, p[active], q[active], forward)
                active, step = active[step > 0], step[step > 0]
                p[active] += step if forward else -step
                q[active] += step if forward else -step
            if level:
                p, q = self.down[level - 1][p], self.down[level - 1][q]
        result[who] = p - a[who] if forward else a[who] - p
        return result

    def _step(self, level: int, p: np.ndarray, q: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols of one level the places agree in at once: none, or a block of one symbol."""
        symbols, ahead, behind = self.levels[level]
        if forward:
            inside = np.maximum(p, q) < len(symbols)
            x, y = (np.where(inside, c, 0) for c in (p, q))
            return np.where(inside & (symbols[x] == symbols[y]), np.minimum(ahead[x], ahead[y]), 0)
        inside = np.minimum(p, q) > 0
        x, y = (np.where(inside, c, 1) for c in (p, q))
        return np.where(inside & (symbols[x - 1] == symbols[y - 1]), np.minimum(behind[x], behind[y]), 0)


_grid = (0, np.zeros(0, np.int64), np.zeros(0, np.int64))


def _grid_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i and i + q for every q and every multiple i of q, ordered by i + q, up to a common length."""
    global _grid
    if _grid[0] < n:
        size = max(1024, 2 * n)
        low = np.concatenate([np.arange(0, size - q, q) for q in range(1, size // 2 + 1)])
        period = np.repeat(np.arange(1, size // 2 + 1), [len(range(0, size - q, q)) for q in range(1, size // 2 + 1)])
        order = np.argsort(low + period, kind="stable")
        _grid = (size, low[order], (low + period)[order])
    return _grid[1], _grid[2]


def _agreeing(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places (i, i + q), i a multiple of q, with the same word, in portions."""
    n = len(symbols)
    if n <= BATCH_WORDS:
        low, high = _grid_upto(n)
        end = np.searchsorted(high, n)
        same = np.flatnonzero(symbols[low[:end]] == symbols[high[:end]])
        low, high = low[same], high[same]
        fits = 2 * (high - low) <= n
        yield low[fits], high[fits]
        return
    held, size = [], 0
    for q in range(1, n // 2 + 1):
        low = np.flatnonzero(symbols[: n - q : q] == symbols[q::q]) * q
        if len(low):
            held.append((low, low + q))
            size += len(low)
        if size >= TESTED_PAIRS:
            yield tuple(np.concatenate(c) for c in zip(*held))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def runs_of(texts: list[np.ndarray], least: int = 12) -> list[np.ndarray]:
    """Runs (start, length, period) of each numbered text, ordered by start, then period.

    Runs shorter than ``least`` words are left out.
    """
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    fresh = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    # A symbol of its own ends each text, so that nothing agrees across texts.
    whole = np.concatenate([c for i, t in enumerate(texts) for c in (t, [fresh + i])]).astype(np.int64)
    grammar = None
    found: list[np.ndarray] = []

    def extend(low: np.ndarray, high: np.ndarray) -> None:
        nonlocal grammar
        grammar = grammar or Grammar(whole)
        after = grammar.agreement(low, high, forward=True)
        before = grammar.agreement(low, high, forward=False)
        period = high - low
        length = before + after + period
        good = length >= np.maximum(least, 2 * period)
        if good.any():
            found.append(np.unique(np.stack([(low - before)[good], length[good], period[good]], 1), axis=0))

    lows, highs, size = [], [], 0
    for text, start in zip(texts, starts):
        for low, high in _agreeing(text) if len(text) >= least else ():
            lows.append(low + start)
            highs.append(high + start)
            size += len(low)
            if size >= TESTED_PAIRS:
                extend(np.concatenate(lows), np.concatenate(highs))
                lows, highs, size = [], [], 0
    if size:
        extend(np.concatenate(lows), np.concatenate(highs))
    if not found:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    runs = np.unique(np.concatenate(found), axis=0)
    # Of equal stretches, the first has the smallest period; the others repeat it.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [s, 0, 0] for a, b, s in zip(cuts, cuts[1:], starts)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


RUNS = "n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string, collapsed_sha256 string"


def _row(words: list[bytes], runs: np.ndarray) -> tuple:
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs.tolist()).encode()
    digests = hashlib.sha256(listed).hexdigest(), hashlib.sha256(collapsed(words, runs)).hexdigest()
    if not len(runs):
        return (0, None, None, None, None, *digests)
    start, length, period = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]))
    return (len(runs), start, length, period, 1000 * length // period, *digests)


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Per document: the number of its runs, its longest run, and digests of all runs and of the text without repeats.

    Words are what stands between ASCII white space. A run has ``least`` words or
    more and at least two periods. The longest run is the first of that length;
    ``exponent_milli`` counts its periods in thousandths. ``runs_sha256`` covers
    ``start,length,period`` of every run, a line each; ``collapsed_sha256`` the words
    that no run repeats, joined by blanks.

    A null or empty text has no words and no run: nulls for the longest, and the
    digests of nothing. Rows are independent of each other, so repeated rows give
    repeated results, an empty table gives an empty one, and other columns are not
    read.
    """

    def found(batches):
        for batch in batches:
            out: list[tuple] = []
            held: list[list[bytes]] = []
            numbers: list[np.ndarray] = []
            size = 0

            def flush():
                nonlocal held, numbers, size
                out.extend(map(_row, held, runs_of(numbers, least)))
                held, numbers, size = [], [], 0

            number: dict[bytes, int] = defaultdict(count().__next__)
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                if size and size + len(words) > BATCH_WORDS:
                    flush()
                    number = defaultdict(count().__next__)
                held.append(words)
                numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                size += len(words)
            if held:
                flush()
            columns = list(zip(*out)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.string()] * 2
            names = ["id", *(c.split()[0] for c in RUNS.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(found, f"id {rows.schema['id'].dataType.simpleString()}, {RUNS}")
