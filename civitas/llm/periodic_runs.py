"""Find stretches of words that repeat with a fixed period, through a grammar of the text.

Recursive pairing replaces word pairs that occur again by new symbols, over
and over, until no pair repeats.  A stretch that is written once in the grammar is
then searched once, however often it occurs: a run belongs to the smallest symbol
that holds it whole, and there it crosses the border between the symbol's two
parts.  The runs across that border are moved to every place where the symbol
stands; what is left of the text at the end is halved again and again and searched in the same
way.  Of the stretches found with one period only the longest, those no other holds, are runs.

A run is a stretch of consecutive words with smallest period q, of at least 12 and
at least 2q words, that no neighbouring word extends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
ROWS_AT_ONCE = 256
Run = tuple[int, int, int]  # start, end, period


def repeating_zones(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie.

    Both halves of a run consist of word pairs that occur twice; at most the one pair between them occurs once.
    """
    pairs = ids[:-1] * (ids.max() + 1) + ids[1:]
    _, place, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    single = np.concatenate([[-1], np.flatnonzero(counts[place] == 1), [len(pairs)]])
    # Words between two pairs that occur once; neighbouring stretches are taken together.
    starts, ends = single[:-1] + 1, single[1:] + 1
    zones: list[list[int]] = []
    long_ = ends - starts >= LEAST_WORDS // 2
    for i in np.flatnonzero((ends - starts >= LEAST_WORDS) | (long_ & np.append(long_[1:], False)) | (long_ & np.insert(long_[:-1], 0, False))):
        if zones and zones[-1][1] == starts[i]:
            zones[-1][1] = int(ends[i])
        else:
            zones.append([int(starts[i]), int(ends[i])])
    return [(a, b) for a, b in zones if b - a >= LEAST_WORDS]


def shared(ids: np.ndarray, left: int, right: int, step: int) -> int:
    """Number of equal words from ``left`` and ``right`` on, going forward (1) or back (-1)."""
    total, size = 0, 16
    while True:
        if step > 0:
            a, b = ids[left + total:left + total + size], ids[right + total:right + total + size]
        else:
            a = ids[max(0, left - total - size + 1):left - total + 1][::-1]
            b = ids[max(0, right - total - size + 1):right - total + 1][::-1]
        n = min(len(a), len(b))
        if not n:
            return total
        differs = a[:n] != b[:n]
        first = int(differs.argmax())
        if differs[first]:
            return total + first
        total, size = total + n, size * 4


def crossing(ids: np.ndarray, border: int) -> list[Run]:
    """Stretches of ``ids`` with a period that hold the words on both sides of ``border``.

    Such a stretch has a whole period on one side, so the word before the border
    stands again one period later, or the word behind it one period earlier.
    """
    found: list[Run] = []
    later = np.flatnonzero(ids[border:] == ids[border - 1]) + 1
    earlier = border - np.flatnonzero(ids[:border] == ids[border])[::-1]
    for forward, periods in ((True, later), (False, earlier)):
        at = 0
        while at < len(periods):
            q = int(periods[at])
            left = border - 1 if forward else border - q
            after, before = shared(ids, left, left + q, 1), shared(ids, left - 1, left + q - 1, -1) if left else 0
            at += 1
            if after + before < q:
                continue
            start, end = left - before, left + after + q
            if not any(q % p == 0 and s <= start and end <= e for s, e, p in found):
                found.append((start, end, q))
            # Inside this stretch its multiples are periods too, but not the smallest.
            rest = periods[at:]
            inside = (border - 1 + rest < end) if forward else (border - rest >= start)
            periods, at = rest[(rest % q != 0) | ~inside], 0
    return [(s, e, q) for s, e, q in found if e - s >= LEAST_WORDS]


def pair_up(ids: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Symbols of the grammar of ``ids``: first word, border, end, and every place where the symbol starts.

    In each round the pairs that outdo their neighbours, by count and then by name,
    become symbols; the last ones are the halves of what no longer repeats.
    """
    symbols, starts = ids, np.append(np.arange(len(ids)), len(ids))
    while len(symbols) > 1:
        pairs = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
        _, place, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        # A fixed shuffle of the names keeps the choice alike wherever the pair occurs.
        rank = counts[place] * (1 << 32) + (place * 2654435761 & 0xFFFFFFFF)
        edge = np.concatenate([[-1], rank, [-1]])
        # Equal neighbours are one pair over and over (a word repeated): every second one counts.
        fresh = np.flatnonzero(np.diff(place, prepend=-1))
        nth = np.arange(len(place)) - np.repeat(fresh, np.diff(np.append(fresh, len(place))))
        chosen = (counts[place] > 1) & (nth % 2 == 0) & (rank >= edge[:-2]) & (rank >= edge[2:])
        often = np.bincount(place[chosen], minlength=len(counts)) > 1
        heads = np.flatnonzero(chosen & often[place])
        if not len(heads):
            break
        order = np.argsort(place[heads], kind="stable")
        names, first = np.unique(place[heads][order], return_index=True)
        for spots in np.split(heads[order], first[1:]):
            at = spots[0]
            yield int(starts[at]), int(starts[at + 1]), int(starts[at + 2]), starts[spots]
        symbols = symbols.copy()
        symbols[heads] = symbols.max() + 1 + np.searchsorted(names, place[heads])
        keep = np.ones(len(symbols), bool)
        keep[heads + 1] = False
        symbols, starts = symbols[keep], starts[np.append(keep, True)]
        symbols = np.unique(symbols, return_inverse=True)[1]
    halves = [(0, len(symbols))]
    while halves:
        low, high = halves.pop()
        if high - low > 1:
            middle = (low + high) // 2
            yield int(starts[low]), int(starts[middle]), int(starts[high]), starts[low:low + 1]
            halves += [(low, middle), (middle, high)]


def longest(found: Sequence[Run]) -> list[Run]:
    """The stretches that no other one with the same period holds, by start and period."""
    out, reach, period = [], -1, 0
    for start, end, q in sorted(set(found), key=lambda r: (r[2], r[0], -r[1])):
        if q != period or end > reach:
            out.append((start, end, q))
            reach, period = end, q
    return sorted(out, key=lambda r: (r[0], r[2]))


def find_runs(words: Sequence[bytes]) -> list[Run]:
    """All runs of a list of words: start, end (exclusive) and smallest period."""
    if len(words) < LEAST_WORDS:
        return []
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    found: list[Run] = []
    for low, high in repeating_zones(ids):
        zone = ids[low:high]
        for first, border, end, places in pair_up(np.unique(zone, return_inverse=True)[1]):
            if end - first >= LEAST_WORDS:
                for start, stop, q in crossing(zone[first:end], border - first):
                    found += [(low + at + start, low + at + stop, q) for at in places.tolist()]
    return longest(found)


def collapse(words: Sequence[bytes], runs: Sequence[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, end, q in runs:
        keep[start + q:end] = False
    return [w for w, kept in zip(words, keep) if kept]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` with its ``runs`` and its ``collapsed`` text.

    ``runs`` lists start (word number from 0), length and period, ordered by start and
    period; ``collapsed`` joins the words that remain by one space.  Words are stretches without ASCII white
    space.  A null text has no words: no runs, an empty text.  Repeated and null ids are rows like any other.
    """
    names = [*keep, "runs", "collapsed"]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                runs, texts = [], []
                for text in part.column(len(keep)).to_pylist():
                    words = (text or b"").split()
                    own = find_runs(words)
                    runs.append([{"start": s, "length": e - s, "period": q} for s, e, q in own])
                    texts.append(b" ".join(collapse(words, own) if own else words))
                yield pa.RecordBatch.from_arrays([*map(part.column, range(len(keep))), pa.array(runs, RUNS),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], names)

    schema = docs.select(*keep, F.expr("cast(null as array<struct<start:bigint,length:bigint,period:bigint>>)").alias("runs"),
                         F.lit("").alias("collapsed")).schema
    return docs.select(*keep, F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(searched, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
