"""Periodic runs of words, caught while a text is read.

A run is a stretch of words that repeats itself with a fixed period, at least
``LEAST_LENGTH`` words and ``LEAST_EXPONENT`` periods long. Each completed block of
``2**k`` words becomes a catcher for the periods from ``2**k`` to ``2**(k + 1)`` (the
smallest blocks also for all shorter ones). With each appended word, one suffix for each
block size is compared with the one catcher at that distance; if they are equal, there is a
square. Any run holds a whole catcher and its repetition, so none is missed. Squares of
the same run are merged into it, and a run goes on growing with the words that follow.

Comparisons use running hashes, and each square is confirmed on the words themselves. Work
grows with the words times the logarithm of the longest text, and memory with a slice of texts.

Words are what ASCII white space separates. Null and empty texts have no words and no runs.
Runs never cross texts. Repeated rows get the same result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.batches import text_slices
from hourglass.llm.textscan import mix_bits
from hourglass.runtime import ship_package

LEAST_LENGTH = 24
LEAST_EXPONENT = 3
SMALLEST_BLOCK = 8
APPENDED_WORDS = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class SquareCatcher:
    """Catches repetitions in a growing sequence of word numbers of which no run is longer than ``longest``."""

    def __init__(self, longest: int):
        self._room = np.empty(0, np.int64), np.zeros(1, np.uint64)
        self.words, self.sums = self._room
        self.power = np.ones(1, np.uint64)
        self.blocks = [SMALLEST_BLOCK]
        while LEAST_EXPONENT * 2 * self.blocks[-1] <= longest:
            self.blocks.append(2 * self.blocks[-1])
        steps = np.full(2 * self.blocks[-1], _BASE)
        steps[0] = 1
        self.powers = np.cumprod(steps, dtype=np.uint64)
        # Start, end and period; those that reach the last word are still growing.
        self.stretches: list[list[int]] = []
        self.growing: list[list[int]] = []

    def append(self, words: np.ndarray) -> None:
        done, total = len(self.words), len(self.words) + len(words)
        if total > len(self._room[0]):
            more = np.zeros(total, np.int64)
            self._room = tuple(np.concatenate([a, more.astype(a.dtype)]) for a in (self.words, self.sums))
        self.words, self.sums = self._room[0][:total], self._room[1][:total + 1]
        self.words[done:] = words
        factors = np.cumprod(np.concatenate([self.power, np.full(len(words), _BASE)]), dtype=np.uint64)
        self.power = factors[-1:]
        terms = mix_bits(words.astype(np.uint64) * _BASE) * factors[:-1]
        self.sums[done + 1:] = self.sums[done:done + 1] + np.cumsum(terms, dtype=np.uint64)
        for stretch in self.growing:
            stretch[1] = self._grown(done - stretch[2], stretch[2])
        squares = [self._caught(done, SMALLEST_BLOCK, 0)] + [self._caught(done, block, 1) for block in self.blocks]
        found = self._merge(np.concatenate(squares))
        self.stretches += found
        self.growing = [s for s in self.growing + found if s[1] == total]

    def _caught(self, done: int, block: int, behind: int) -> np.ndarray:
        """``start, period, end`` of squares whose last word is new; the catcher is ``behind`` blocks before the suffix's own."""
        suffix = np.arange(max(done - block + 1, behind * block), len(self.words) - block + 1)
        catcher = (suffix // block - behind) * block
        period = suffix - catcher
        equal = (self.sums[suffix + block] - self.sums[suffix]
                 == (self.sums[catcher + block] - self.sums[catcher]) * self.powers[period]) & (period > 0)
        return np.stack([catcher[equal], period[equal], suffix[equal] + block], 1)

    def _merge(self, squares: np.ndarray) -> list[list[int]]:
        """The stretches that the squares belong to, but for those that were growing already."""
        squares = squares[np.lexsort((squares[:, 1], squares[:, 0]))]
        starts, periods, ends = squares.T
        fresh = np.ones(len(squares), bool)
        found = []

        def explain(start: int, end: int, period: int) -> None:
            near = slice(*np.searchsorted(starts, [start, end]))
            fresh[near] &= (ends[near] > end) | (periods[near] % period != 0)

        for start, end, period in self.growing:
            explain(start, end, period)
        for i in range(len(squares)):
            if fresh[i]:
                at, period = int(starts[i]), int(periods[i])
                end = self._grown(at, period)
                if end >= ends[i]:
                    start = self._begun(at, period)
                    found.append([start, end, period])
                    explain(start, end, period)
        return found

    def _grown(self, at: int, period: int) -> int:
        """Where the words from ``at`` on stop repeating with ``period``."""
        size = 64
        while True:
            ahead = self.words[at + period:at + period + size]
            differ = np.flatnonzero(self.words[at:at + len(ahead)] != ahead)
            if len(differ) or len(ahead) < size:
                return at + period + (int(differ[0]) if len(differ) else len(ahead))
            at, size = at + size, 2 * size

    def _begun(self, at: int, period: int) -> int:
        """Where the words before ``at`` start repeating with ``period``."""
        size = 64
        while True:
            low = max(0, at - size)
            differ = np.flatnonzero(self.words[low:at] != self.words[low + period:at + period])
            if len(differ) or low == 0:
                return low + int(differ[-1]) + 1 if len(differ) else 0
            at, size = low, 2 * size

    def runs(self) -> list[tuple[int, int, int]]:
        """``start, length, period`` of all runs so far, by start, then period."""
        long_enough = {}
        for start, end, period in self.stretches:
            if end - start >= max(LEAST_LENGTH, LEAST_EXPONENT * period):
                long_enough[start, end] = min(period, long_enough.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in long_enough.items())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the offsets of each text's words among them."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), before[offsets]


def _runs_of_texts(words: pa.Array, offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs in all texts, by their place in ``words``."""
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    texts = len(offsets) - 1
    # A number of its own after each text keeps runs from crossing.
    numbers = np.insert(numbers, offsets[1:], -1 - np.arange(texts))
    catcher = SquareCatcher(int(np.diff(offsets).max(initial=0)))
    for at in range(0, len(numbers), APPENDED_WORDS):
        catcher.append(numbers[at:at + APPENDED_WORDS])
    ends = offsets[1:] + np.arange(texts)
    return [(start - int(np.searchsorted(ends, start)), length, period) for start, length, period in catcher.runs()]


def _collapsed(words: pa.Array, offsets: np.ndarray, runs: list[tuple[int, int, int]]) -> pa.Array:
    """The texts with one space between words, and only the first period of each run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(pa.array(before[offsets], pa.int32()), words.filter(pa.array(kept)))
    return pc.binary_join(lists, " ")


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length, period; in words) and ``collapsed`` in place of ``text``.

    ``collapsed`` is the text without the repetitions: of each run, only the first period
    stays. Columns of these names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, offsets = _words(batch["text"])
            runs = _runs_of_texts(words, offsets)
            table = np.array(runs, np.int64).reshape(-1, 3)
            owned = np.searchsorted(table[:, 0], offsets)
            columns = table.copy()
            columns[:, 0] -= offsets[np.searchsorted(offsets, table[:, 0], "right") - 1]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in columns.T], names=["start", "length", "period"])
            yield (batch.drop_columns(["text"])
                   .append_column("runs", pa.ListArray.from_arrays(pa.array(owned, pa.int32()), structs))
                   .append_column("collapsed", _collapsed(words, offsets, runs)))

    docs = docs.drop("runs", "collapsed")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("runs", T.ArrayType(RUN)),
                                              T.StructField("collapsed", T.StringType())]))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""
    def more(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), more)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (find_runs(docs.select("doc_id", "text")).withColumn("best", most_repeated(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
