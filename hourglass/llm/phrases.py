"""Phrases whose words keep company: frequent sequences of two to five words, scored by how much
more often they occur than their parts would by chance.

Phrases are counted by sorting pointers to the suffixes of all texts, five words deep, with
a multikey quicksort: it parts the suffixes three ways by one word, and goes on to the next
word within the equal part. The size of an equal part is the count of its phrase; a part
below the least count is abandoned, as no phrase within it can be frequent.

1. Words and pairs of neighbouring words are counted. The frequent pairs mark bits in a table
   of fixed size, which each task gets.
2. Suffixes are cut where a pair is not marked. Equal ones are combined, then all are dealt out
   by their leading words in ranges of about ``PART_ROWS`` rows. So the suffixes of a very
   frequent word or pair spread over several parts.
3. Each part is sorted. A phrase that may go on in a neighbouring part is reported by both,
   whatever its count, and the counts are added up.

Everything is counted for each language apart; rows without one count as ``und``. Null and
empty texts have no words. Very long texts are read in one piece, and repeated rows count each
time. Words are compared by 64-bit hashes and written as they occur. An empty table gives an
empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.batches import text_slices
from hourglass.llm.textscan import mix_bits, text_bytes, word_hashes
from hourglass.runtime import ship_package
from hourglass.sources.sinks import materialize

LEAST_COUNT = 100
LONGEST = 5
BEST = 2000
PART_ROWS = 1 << 19
NO_LANGUAGE = "und"
# 8 MB, whatever the number of pairs; two pairs that share a bit cost time, not correctness.
PAIR_BITS = 26
BITMAP_BITS = 8 * 4096

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
# What each byte of a word counts as, with A-Z in lower case; 0 for bytes that separate words.
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[65:91] += 32
_CLASSES[_BREAKS] = 0
_CLASSES[[9, 32]] = 0

WORDS = [f"w{i}" for i in range(LONGEST)]


class Words:
    """Hashes of all words in some texts, and how many words are ``left`` in each one's piece, itself included."""

    def __init__(self, texts: pa.Array):
        data, self.texts = text_bytes(texts)
        self.low, high = self.texts[0], self.texts[-1]
        self.data = data[self.low:high]
        pieces = np.sort(np.concatenate([self.texts, self.low + np.flatnonzero(_BREAKS[self.data])]))
        self.hashes, ends = word_hashes(data, pieces, _CLASSES)
        self.left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(self.hashes))
        self.per_text = np.diff(ends[np.searchsorted(pieces, self.texts)])

    def pairs(self) -> np.ndarray:
        """A hash of each word and the one after it."""
        return mix_bits(self.hashes * np.uint64(3) + np.append(self.hashes[1:], self.hashes[:1])).view(np.int64)

    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes in lower case, and where each word starts and stops in them."""
        lower = _CLASSES[self.data]
        inside = lower > 0
        joined = inside[1:] & inside[:-1]
        borders = self.texts[(self.texts > self.low) & (self.texts < self.texts[-1])] - self.low - 1
        joined[borders] = False
        return lower, np.flatnonzero(inside & ~np.append(False, joined)), np.flatnonzero(inside & ~np.append(joined, False)) + 1


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def count_words_and_pairs(docs: DataFrame) -> DataFrame:
    """Counts ``n`` of all pairs (by ``hash``), all words (by ``lang, hash, word``) and all words of a language (by ``lang``)."""
    schema = pa.schema([("lang", pa.string()), ("hash", pa.int64()), ("word", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch["text"])
            pairs, n = np.unique(words.pairs()[words.left > 1], return_counts=True)
            yield _batch(schema, lang=[None] * len(n), hash=pairs, word=[None] * len(n), n=n)
            lower, starts, stops = words.spelled()
            languages = batch["lang"].dictionary_encode()
            language = np.repeat(languages.indices.to_numpy(), words.per_text)
            for code, lang in enumerate(languages.dictionary.to_pylist()):
                own = np.flatnonzero(language == code)
                hashes, first, n = np.unique(words.hashes[own], return_index=True, return_counts=True)
                texts = [lower[a:b].tobytes().decode() for a, b in zip(starts[own[first]], stops[own[first]])]
                yield _batch(schema, lang=[lang] * (len(n) + 1), hash=[*hashes.view(np.int64).tolist(), None],
                             word=[*texts, None], n=[*n.tolist(), len(own)])

    counted = docs.mapInArrow(run, "lang string, hash long, word string, n long")
    return counted.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))


def mark_pairs(pairs: DataFrame) -> np.ndarray:
    """A table of ``2**PAIR_BITS`` bits, with those of the given hashes set."""
    bit = F.shiftrightunsigned("hash", 64 - PAIR_BITS)
    parts = (pairs.select(F.floor(bit / BITMAP_BITS).alias("part"), (bit % BITMAP_BITS).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros((2**PAIR_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def frequent_suffixes(docs: DataFrame, marked: np.ndarray) -> DataFrame:
    """``lang, w0 ... w4, n``: distinct suffixes of up to five words, cut after the last marked pair; 0 stands for no word."""
    table = docs.sparkSession.sparkContext.broadcast(marked)
    schema = pa.schema([("lang", pa.string()), *[(w, pa.int64()) for w in WORDS], ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch["text"])
            bit = words.pairs().view(np.uint64) >> np.uint64(64 - PAIR_BITS)
            goes_on = (words.left > 1) & (table.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0)
            languages = batch["lang"].dictionary_encode()
            at = np.flatnonzero(goes_on)
            columns = [np.repeat(languages.indices.to_numpy(), words.per_text)[at].astype(np.int64), words.hashes[at].view(np.int64)]
            there = np.ones(len(at), bool)
            for i in range(1, LONGEST):
                there = there & goes_on[np.minimum(at + i - 1, len(goes_on) - 1)]
                columns.append(np.where(there, words.hashes[np.minimum(at + i, len(goes_on) - 1)].view(np.int64), 0))
            lang = languages.dictionary.take(pa.array(columns[0]))
            yield _batch(schema, lang=lang, n=np.ones(len(at), np.int64), **dict(zip(WORDS, columns[1:])))

    suffixes = docs.mapInArrow(run, ", ".join(["lang string", *[f"{w} long" for w in WORDS], "n long"]))
    return suffixes.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def equal_parts(keys: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``row, depth, count`` of each prefix of ``depth`` keys that rows of a total ``n`` of ``least`` share; ``row`` is one of them.

    The prefixes of the first and the last row in order come whatever their count. A prefix
    ends before a 0.
    """
    edge = np.zeros(len(n), bool)
    for extreme in (np.min, np.max):
        rows = np.arange(len(n))
        for key in keys:
            rows = rows[key[rows] == extreme(key[rows], initial=key[rows[0]])] if len(rows) else rows
        edge[rows] = True
    todo = [(np.arange(len(n)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == len(keys) or (n[rows].sum() < least and not edge[rows].any()):
            continue
        key = keys[depth][rows]
        pivot = key[len(key) // 2]
        todo += [(rows[key < pivot], depth), (rows[key > pivot], depth)]
        equal = rows[key == pivot]
        count = int(n[equal].sum())
        if pivot != 0 and (count >= least or edge[equal].any()):
            yield int(equal[0]), depth + 1, count
            todo.append((equal, depth + 1))


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, a``: how often each phrase of two to five words occurs, if at least ``least`` times."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.list_(pa.int64())), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if part is None or not part.num_rows:
            return
        languages = sorted(set(part["lang"].to_pylist()))
        codes = {lang: i + 1 for i, lang in enumerate(languages)}
        words = [part[w].to_numpy() for w in WORDS]
        keys = [np.array([codes[x] for x in part["lang"].to_pylist()]), *words]
        found = [(languages[keys[0][row] - 1], [int(w[row]) for w in words[:depth - 1]], count)
                 for row, depth, count in equal_parts(keys, part["n"].to_numpy(), least) if depth > 2]
        lang, phrase, n = zip(*found) if found else ([], [], [])
        yield _batch(schema, lang=lang, phrase=phrase, n=n)

    stored = materialize(suffixes)
    parts = stored.count() // PART_ROWS + 1
    counted = stored.repartitionByRange(parts, "lang", *WORDS).mapInArrow(run, "lang string, phrase array<long>, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)


def score_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with ``l, r, n, score`` of the cut into two parts that scores lowest.

    ``counts`` holds the parts in the form of ``phrases``, ``totals`` each language's words ``n``.
    """
    size = F.size("phrase")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("phrase", 1, F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, size - F.col("k"))))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    # Products of three counts may pass 64 bits.
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))"
                   " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(lowest)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_fragments(phrases: DataFrame) -> DataFrame:
    """``phrases`` but for those that only ever occur within a longer one."""
    size = F.size("phrase")
    # A phrase always within one two words longer is so within one a word longer too.
    ends = F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))
    longer = (phrases.filter(size > 2).select("lang", F.explode(ends).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    return (phrases.join(longer, ["lang", "phrase"], "left").filter(F.col("around").isNull() | (F.col("around") < F.col("a")))
            .drop("around"))


def spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their words as text."""
    spelled = (phrases.select("lang", "phrase", F.posexplode("phrase").alias("place", "hash"))
               .join(words.select("lang", "hash", "word"), ["lang", "hash"]).groupBy("lang", "phrase")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
               .select("lang", "phrase", F.array_join(F.col("spelled.word"), " ").alias("_text")))
    return phrases.join(spelled, ["lang", "phrase"]).drop("phrase").withColumnRenamed("_text", "phrase")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language of ``docs`` (text, lang), of those that occur ``least`` times.

    A phrase that occurs ``a`` times is cut where it scores lowest: 1000 * a * n / (l * r), if
    the language has ``n`` words and the parts occur ``l`` and ``r`` times. Ties go to the more
    frequent phrase, then to the first in byte order.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counts = materialize(count_words_and_pairs(docs).filter((F.col("n") >= least) | F.col("hash").isNull()))
    words = counts.filter(F.col("word").isNotNull())
    totals = counts.filter(F.col("hash").isNull()).select("lang", "n")
    marked = mark_pairs(counts.filter(F.col("lang").isNull()))
    phrases = materialize(count_phrases(frequent_suffixes(docs, marked), least))
    parts = phrases.unionByName(words.select("lang", F.array("hash").alias("phrase"), F.col("n").alias("a")))
    scored = spell(score_cuts(without_fragments(phrases), parts, totals), words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
