"""Periodic runs in texts: stretches of words that repeat with a fixed period, found and collapsed.

A run is a longest stretch of words in which words one period apart are equal. Two words that
stand one period apart somewhere inside it agree, and so do all words around them up to the
run's ends. So it is enough to look at a grid of positions for each period, and to ask at each
of them how far the text and its copy, shifted by the period, agree in both directions. The
grids of all periods together have about n log n points.

How far two places agree is answered by :class:`Agreement` in a few steps, however long the
answer is. It sorts only the suffixes that start in a difference cover: a set of residues that
holds every distance, so any two places reach sampled ones within a few words.

Texts are handled in blocks inside Spark tasks. Words are compared by 64-bit hashes.

Defined cases: a null text has no words and becomes the empty text; rows come back one for one,
also repeated ones and those without an id; an empty table gives no rows; further columns are
ignored.
"""

from __future__ import annotations

from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import small_batches
from tidings.llm.words import NOT_SPACE, SAME, Words, mix, word_blocks

#: Every distance modulo CYCLE is the difference of two of these residues.
CYCLE, COVER = 21, (0, 1, 4, 14, 16)
_PAIRS_AT_A_TIME = 1 << 20


def _shifts() -> np.ndarray:
    """Steps until both places are sampled, by the first one's residue and their distance."""
    sampled = np.isin(np.arange(3 * CYCLE) % CYCLE, COVER)
    return np.array([[next(k for k in range(CYCLE) if sampled[r + k] and sampled[r + d + k]) for d in range(CYCLE)]
                     for r in range(CYCLE)])


class Agreement:
    """How many values of an array are equal from two places on.

    The array must end with a value that it holds only once.
    """

    _shift = _shifts()

    def __init__(self, values: np.ndarray):
        self.values = values

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal values from each i and its larger j on."""
        same = self._near(i, j, np.full(len(i), CYCLE))
        far = np.flatnonzero(same == CYCLE)
        if len(far):
            i, j = i[far] + CYCLE, j[far] + CYCLE
            shift = self._shift[i % CYCLE, (j - i) % CYCLE]
            near = self._near(i, j, shift)
            same[far] += near
            far, i, j = (x[near == shift] for x in (far, i + shift, j + shift))
            whole = self._sampled(i, j)
            same[far] += whole + self._near(i + whole, j + whole, np.full(len(far), CYCLE))
        return same

    def _near(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal values, looking at ``most`` of them at most, one after another."""
        same, live = np.zeros(len(i), np.int64), np.arange(len(i))
        while len(live := live[same[live] < most[live]]):
            live = live[self.values[i[live] + same[live]] == self.values[j[live] + same[live]]]
            same[live] += 1
        return same

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each sampled place, ranks of the sampled suffixes, and a table of least common prefixes.

        Suffixes are compared in blocks of CYCLE values, each block by its hash, so the
        common prefixes count whole blocks.
        """
        n = len(self.values)
        places = np.flatnonzero(np.isin(np.arange(n) % CYCLE, COVER))
        padded = np.concatenate([self.values, np.zeros(CYCLE, np.uint64)])
        blocks = np.zeros(len(places), np.uint64)
        for k in range(CYCLE):
            blocks = mix(blocks + padded[places + k] + np.uint64(k + 1))
        count = len(places)
        number = np.full(n + CYCLE, count, np.int32)
        number[places] = np.arange(count)
        ranks = [np.append(np.unique(blocks, return_inverse=True)[1], -1)]
        jumps = [np.append(number[places + CYCLE], count)]
        while ranks[-1].max() < count - 1:
            pairs = ranks[-1] * np.int64(count + 1) + ranks[-1][jumps[-1]] + 1
            ranks.append(np.append(np.unique(pairs[:-1], return_inverse=True)[1], -1))
            jumps.append(jumps[-1][jumps[-1]])
        order = np.argsort(ranks[-1][:-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(max(0, count - 1), np.int32)
        for k in reversed(range(len(ranks))):
            equal = (ranks[k][a] == ranks[k][b]) & (a != count)
            common += equal.astype(np.int32) << k
            a, b = np.where(equal, jumps[k][a], a), np.where(equal, jumps[k][b], b)
        least = [common]
        while 2 << (len(least) - 1) <= len(common):
            half = 1 << (len(least) - 1)
            row = least[-1].copy()
            row[: len(common) - half] = np.minimum(least[-1][: len(common) - half], least[-1][half:])
            least.append(row)
        return number, ranks[-1], np.stack(least)

    def _sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal values from sampled places on, in whole blocks: the least common prefix between their ranks."""
        if not len(i):
            return np.zeros(0, np.int64)
        number, ranks, least = self._index
        a, b = ranks[number[i]], ranks[number[j]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        return CYCLE * np.minimum(least[level, low], least[level, high - (1 << level)]).astype(np.int64)


def _grid(n: int, longest: int, step: int):
    """Yield (places, periods): for each period up to ``longest``, every ``step`` periods a place."""
    first = 1
    while first <= longest:
        last = min(longest, first + max(0, _PAIRS_AT_A_TIME * step * first // n))
        periods = np.arange(first, last + 1)
        counts = np.maximum(0, n - periods + step * periods - 1) // (step * periods)
        period = np.repeat(periods, counts)
        yield (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * step * period, period
        first = last + 1


def runs_of(values: np.ndarray, longest: int, copies: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs, in order, of periods up to ``longest``.

    A run has at least ``copies`` periods and ``least`` values, and its smallest period counts.
    The array must end with a value that it holds only once.
    """
    onward, backward = Agreement(values), Agreement(np.append(values[-2::-1], values[-1]))
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _grid(len(values), longest, copies - 1):
        equal = values[at] == values[at + period]
        at, period = at[equal], period[equal]
        after = onward(at, at + period)
        mirror = len(values) - 1 - at
        before = backward(mirror - period, mirror)
        length = before + after + period
        long = length >= np.maximum(copies * period, least)
        found.append(np.stack([at - before, length, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)  # the same stretch also repeats with multiples of its period
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_by_row(words: Words, copies: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a block of texts, and the row of each; texts are kept apart by values of their own."""
    counts = np.diff(words.bounds)
    rows = len(counts)
    values = np.empty(len(words.hashes) + rows, np.uint64)
    values[np.arange(len(words.hashes)) + words.rows] = words.hashes
    values[words.bounds[1:] + np.arange(rows)] = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1 << 63))
    runs = runs_of(values, int(counts.max()) // copies, copies, least)
    starts = words.bounds[:-1] + np.arange(rows)
    row = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[row]
    return runs, row


def _collapser(copies: int, least: int):
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches):
        for batch in batches:
            counts, runs, kept = [np.zeros(0, np.int64)], [], []
            for words in word_blocks(batch.column(1), NOT_SPACE, SAME):
                counts.append(np.diff(words.bounds))
                found, rows = _runs_by_row(words, copies, least)
                ends = np.searchsorted(rows, np.arange(len(counts[-1]) + 1)).tolist()
                for row, count in enumerate(counts[-1].tolist()):
                    own = found[ends[row]: ends[row + 1]].tolist()
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    if not count:
                        kept.append("")
                        continue
                    first = words.bounds[row]
                    body = words.data[words.starts[first]: words.ends[first + count - 1]].tobytes().split()
                    if own:
                        keep = np.ones(count, bool)
                        for start, length, period in own:
                            keep[start + period: start + length] = False
                        body = compress(body, keep)
                    kept.append(b" ".join(body).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts)), pa.array(runs, runs_type),
                                              pa.array(kept, pa.string())], ["doc", "n_words", "runs", "kept"])

    return collapse


def collapse_runs(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", copies: int = 4,
                  least: int = 6) -> DataFrame:
    """Return per row: its id, n_words, runs (start, length, period; by start, then period) and text.

    Words are what stands between blanks, tabs and line ends. Runs repeat at least ``copies``
    times and have ``least`` words or more. The returned text keeps one copy of what a run
    repeats, and has its words one space apart.
    """
    texts = small_batches(documents).select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    shape = f"doc {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept string"
    return (texts.mapInArrow(_collapser(copies, least), shape)
            .select(F.col("doc").alias(doc_id), "n_words", "runs", F.col("kept").alias("text")))


def longest_runs(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"),
                                                                 (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.back")).alias("start"), "run.length",
        (-F.col("run.shorter")).alias("period"), F.expr("1000 * run.length div -run.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
