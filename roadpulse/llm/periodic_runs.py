"""Stretches of text that repeat one sequence of words at least four times in a row.

The words of a chunk of documents are compressed with Re-Pair: pairs that occur
most often among their neighbours become one new symbol, round after round, until
no pair repeats; what is left is joined two by two. Every run lies inside some
symbol and crosses the place where its two halves meet. So each symbol is searched
for runs across that place once, wherever it occurs, and the runs found are copied
to all its positions and merged into the longest intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadpulse.llm.words import document_chunks, mix, text_bytes, word_hashes

TIMES = 4
SHORTEST = 6
TESTS_AT_ONCE = 1 << 22

_PRIME, _SMALL_BASE = (1 << 31) - 1, 918_273_645
_WIDE_BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = ArrayType(StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")]), False)


class Stretches:
    """Compares stretches of a word sequence by two independent rolling hashes."""

    def __init__(self, words: np.ndarray):
        self.words, n = words, len(words)
        self.wide_power = np.full(n + 1, _WIDE_BASE)
        self.wide_power[0] = 1
        np.multiply.accumulate(self.wide_power, out=self.wide_power)
        power = np.ones(1, np.int64)
        while len(power) <= n:
            power = np.concatenate([power, power * (int(power[-1]) * _SMALL_BASE % _PRIME) % _PRIME])
        self.power = power[: n + 1]
        self.wide, self.small = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.int64)
        np.cumsum(words * self.wide_power[:-1], out=self.wide[1:])
        np.cumsum((words >> np.uint64(33)).astype(np.int64) * self.power[:-1] % _PRIME, out=self.small[1:])

    def same(self, at: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches at ``at`` and, further on, at ``other`` hold equal words."""
        gap, a, b = other - at, at + length, other + length
        equal = (self.wide[a] - self.wide[at]) * self.wide_power[gap] == self.wide[b] - self.wide[other]
        small = (self.small[a] - self.small[at]) % _PRIME * self.power[gap] - (self.small[b] - self.small[other])
        return equal & (small % _PRIME == 0)

    def common(self, at: np.ndarray, other: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from both places on (or before them), up to ``most``."""
        length = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            shift = longer[fits] if back else 0
            ok = fits[self.same(at[fits] - shift, other[fits] - shift, longer[fits])]
            length[ok] = longer[ok]
        return length


@dataclass
class Symbols:
    """Occurrences of the symbols that Re-Pair made: where each starts, its halves meet and it ends."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def repetitive_words(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that could be part of a run, and the gapless stretch that each belongs to.

    A run holds each of its words at least four times, so rarer words part the text, again and again.
    """
    places, part = np.arange(len(words)), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    while len(places):
        _, which, counts = np.unique(mix(words[places] ^ mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        keep = (counts[which] >= TIMES) & (np.bincount(part)[part] >= SHORTEST)
        if keep.all():
            break
        places, part = places[keep], part[keep]
        part = np.cumsum(np.diff(places, prepend=-2) + np.diff(part, prepend=0) != 1) if len(places) else part
    return places, part


def re_pair(words: np.ndarray, places: np.ndarray, part: np.ndarray) -> Symbols:
    """Compress each part of the word sequence to one symbol."""
    _, symbol = np.unique(words[places], return_inverse=True)
    end, following, made = places + 1, int(symbol.max(initial=-1)) + 1, []
    shuffled, repeats = np.random.default_rng(1), True
    while len(places) and (part[1:] == part[:-1]).any():
        pair = np.flatnonzero(part[1:] == part[:-1])
        if repeats:
            kinds, which, counts = np.unique(symbol[pair] * following + symbol[pair + 1], return_inverse=True, return_counts=True)
            # Frequent pairs first, in any fixed order among equals; a pair that occurs once has no rank.
            rank = np.full(len(places) + 1, -1)
            rank[pair] = np.where(counts > 1, counts * len(kinds) + shuffled.permutation(len(kinds)), -1)[which]
            before, now, after = rank[np.arange(len(places)) - 1], rank[:-1], rank[1:]
            # In a row of one symbol the same pair overlaps itself: take every other one.
            begins = np.maximum.accumulate(np.where(before != now, np.arange(len(places)), 0))
            chosen = np.flatnonzero((now >= 0) & (now >= before) & (now >= after) & ((np.arange(len(places)) - begins) % 2 == 0))
            repeats = len(chosen) > 0
            if not repeats:
                continue
            found = symbol[chosen] * following + symbol[chosen + 1]
            _, new = np.unique(found, return_inverse=True)
        else:
            first = np.maximum.accumulate(np.where(np.diff(part, prepend=-1) != 0, np.arange(len(places)), 0))
            chosen = pair[(pair - first[pair]) % 2 == 0]
            new = np.arange(len(chosen))
        made.append((new + following, places[chosen], places[chosen + 1], end[chosen + 1]))
        symbol[chosen], end[chosen] = new + following, end[chosen + 1]
        following += int(new.max()) + 1
        left = np.ones(len(places), bool)
        left[chosen + 1] = False
        symbol, places, end, part = symbol[left], places[left], end[left], part[left]
    none = np.zeros(0, np.int64)
    return Symbols(*(np.concatenate(column) for column in zip(*made, strict=True))) if made else Symbols(none, none, none, none)


def _crossing_runs(text: Stretches, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Symbol number, bounds and period of the runs across the middle of each symbol.

    Four periods leave at least two on one side of the middle, so every period is tried there.
    """
    for right in (True, False):
        most = np.minimum((end - middle if right else middle - start) // 2, (end - start) // TIMES)
        ends = np.cumsum(most)
        first = 0
        while first < len(most):
            last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + TESTS_AT_ONCE, "right")), first + 1)
            which = np.repeat(np.arange(first, last), most[first:last])
            period = np.arange(len(which)) - np.repeat(ends[first:last] - most[first:last] - (ends[first] - most[first]), most[first:last]) + 1
            first = last
            at = middle[which] if right else middle[which] - 2 * period
            edge = 0 if right else 2 * period - 1
            likely = text.words[at + edge] == text.words[at + edge + np.where(right, period, -period)]
            which, period, at = which[likely], period[likely], at[likely]
            square = text.same(at, at + period, period)
            which, period, at = which[square], period[square], at[square]
            low = at - text.common(at, at + period, at - start[which], back=True)
            high = at + period + text.common(at, at + period, end[which] - at - period)
            long = high - low >= np.maximum(SHORTEST, TIMES * period)
            yield which[long], low[long], high[long], period[long]


def _shortest_periods(group: np.ndarray, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
    """One of the rows with equal group and bounds: that with the smallest period."""
    order = np.lexsort((period, high, low, group))
    keys = np.stack([group[order], low[order], high[order]])
    return order[np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])] if len(order) else order


def maximal_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period, for word hashes of several texts.

    A run is a longest stretch with that period, at least four periods and six words long.
    """
    found = re_pair(words, *repetitive_words(words, rows))
    if not len(found.symbol):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(found.symbol, kind="stable")
    _, first, times = np.unique(found.symbol[order], return_index=True, return_counts=True)
    start, middle, end = (column[order[first]] for column in (found.start, found.middle, found.end))
    parts = zip(*_crossing_runs(Stretches(words), start, middle, end), strict=True)
    which, low, high, period = (np.concatenate(part) for part in parts)
    kept = _shortest_periods(which, low, high, period)
    which, low, high, period = which[kept], low[kept], high[kept], period[kept]
    # Copy each run to all places of its symbol.
    copies = times[which]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = found.start[order[np.repeat(first[which], copies) + nth]] - np.repeat(start[which], copies)
    low, high, period = np.repeat(low, copies) + shift, np.repeat(high, copies) + shift, np.repeat(period, copies)
    # Parts of one run overlap by a period at least; different runs of one period do not.
    order = np.lexsort((low, period))
    low, high, period = low[order], high[order], period[order]
    if not len(low):
        return low, high, period
    base = period * (len(words) + 1)
    reach = np.maximum.accumulate(high + base)
    new = np.concatenate([[True], (low + base)[1:] > reach[:-1] - period[1:]])
    first = np.flatnonzero(new)
    low, high, period = low[first], np.maximum.reduceat(high, first), period[first]
    kept = _shortest_periods(np.zeros(len(low), np.int64), low, high, period)
    kept = kept[np.lexsort((period[kept], low[kept]))]
    return low[kept], high[kept], period[kept]


def _describe(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    data, offsets = text_bytes(texts)
    words, rows = word_hashes(data, offsets, fold_case=False)
    low, high, period = maximal_runs(words, rows)
    row = np.searchsorted(rows, low, "right") - 1
    fields = [pa.array(column) for column in (low - rows[row], high - low, period)]
    spans = pa.StructArray.from_arrays(fields, fields=[pa.field(f.name, pa.int64(), False) for f in RUNS.elementType])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), spans)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, low + period, 1)
    np.add.at(covered, high, -1)
    dropped = np.cumsum(covered)[:-1] > 0
    collapsed, bounds = [], offsets.tolist()
    some = np.add.reduceat(np.append(dropped, False), rows[:-1]) * (np.diff(rows) > 0) > 0 if len(words) else np.zeros(len(texts), bool)
    raw = data.tobytes()
    for i in range(len(texts)):
        found = raw[bounds[i] : bounds[i + 1]].split()
        if some[i]:
            found = [found[k] for k in np.flatnonzero(~dropped[rows[i] : rows[i + 1]]).tolist()]
        collapsed.append(b" ".join(found))
    return runs, pa.array(collapsed, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row, from its whole ``text``.

    ``runs`` lists start (word number from 0), length and smallest period of each
    run, by start and period. ``collapsed`` is the text with only the first period
    of each run left, its words joined by one blank. A null, empty or blank text
    has no runs and an empty ``collapsed``. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    schema = docs.select(*kept).schema.add("runs", RUNS).add("collapsed", StringType())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in document_chunks(text_bytes(batch["text"])[1]):
                part = batch.slice(first, last - first)
                runs, collapsed = _describe(part["text"])
                yield part.select(kept).append_column("runs", runs).append_column("collapsed", collapsed)

    return docs.mapInArrow(describe, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the one repeated most often, and SHA-256 digests of all runs and the collapsed text.

    The most repeated run has the greatest length in periods; of equals, the first.
    Without a run its four columns are null.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
