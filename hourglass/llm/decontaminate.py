"""Benchmark decontamination: finding edited copies of benchmark items in documents.

Texts are compared as sequences of lower-case words; in scripts that put no spaces
between words, each character counts as one. A random walk (CGK embedding)
reads a window of words and, at each step, stays or moves on by a random function
of the word it sees. After an insertion or deletion two walks soon meet again, so
windows at a small edit distance have embeddings at a small Hamming distance.
Each repetition samples some steps of a walk; windows that agree on all of them
are candidates. Repetitions follow from the target recall.

Windows are sized to the items: about half an item's words, as a power of two.
Documents have a window at every ``STRIDE``-th word, items at every word. Each
candidate is verified by the exact edit distance between the item and the best
matching stretch of the document, which may be up to ``EDIT_RATE`` of the item.

The benchmark goes to the tasks in blocks of bounded size, one pass over the
documents for each; documents are never shuffled.

Items of fewer than ``MIN_WORDS`` words are found by their exact sequence of words.
Null texts and items without words match nothing. Repeated documents and items are each
reported. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.textscan import mix_bits, sequence_hashes, text_bytes, word_hashes
from hourglass.runtime import ship_package

EDIT_RATE = 0.2
MIN_WORDS = 8
RECALL = 0.99
STEP_AGREEMENT = 0.85
SAMPLED_STEPS = 6
WALKS = 3
STRIDE = 4
LARGEST_WINDOW = 64
ITEM_BLOCK_BYTES = 4 << 20
SLICE_WORDS = 1 << 18
# The plain range comes first, as it rules out most characters without a look at their script.
UNSPACED = r"([\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"
LEAKS = "doc_id long, item_id long, edits int, item_words int, first_word long"

# Letters, digits and all bytes of non-ASCII characters belong to words.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def spaced(text: Column) -> Column:
    """Lower-case ``text`` with spaces around each character that is a word of its own."""
    return F.regexp_replace(F.lower(text), UNSPACED, " $1 ")


def repetitions(recall: float = RECALL) -> int:
    """Samples needed so that two windows which agree on most steps meet in one of them."""
    return math.ceil(math.log(1 - recall) / math.log(1 - STEP_AGREEMENT ** SAMPLED_STEPS))


def window_size(words: int) -> int:
    return 1 << int(math.log2(min(LARGEST_WINDOW, max(MIN_WORDS // 2, words // 2))))


def walk_signatures(words: np.ndarray, starts: np.ndarray, size: int, recall: float) -> Iterator[np.ndarray]:
    """One signature per window start for each repetition; windows hold ``size`` words."""
    steps, count = size * 3 // 2, repetitions(recall)
    samples = [np.random.default_rng([size, r]) for r in range(count)]
    picks = [np.sort(rng.choice(steps, min(SAMPLED_STEPS, steps), replace=False)) for rng in samples]
    factors = [rng.integers(1, 2**63, steps, dtype=np.uint64) | np.uint64(1) for rng in samples]
    padded = np.concatenate([words, np.zeros(steps + 1, np.uint64)])
    for walk in range(WALKS):
        seen = mix_bits(padded + np.uint64(walk + 1))
        mine = range(walk, count, WALKS)
        signatures = {r: np.zeros(len(starts), np.uint64) for r in mine}
        at = starts.copy()
        for step in range(steps):
            word = seen[at]
            for r in mine:
                if step in picks[r]:
                    signatures[r] += word * factors[r][step]
            at += ((word >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
        yield from signatures.values()


class ItemIndex:
    """Signatures of all windows of some benchmark items, by window size and repetition."""

    def __init__(self, ids: list, texts: list[str], recall: float = RECALL):
        data, offsets = text_bytes(pa.array([t.lower() for t in texts], pa.string()))
        words, ends = word_hashes(data, offsets, WORD_BYTES)
        self.recall, self.ids = recall, ids
        self.items = [words[a:b] for a, b in zip(ends, ends[1:])]
        by_size: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if len(item) >= MIN_WORDS:
                by_size.setdefault(window_size(len(item)), []).append(i)
        self.tables = {size: self._tables(members, size) for size, members in by_size.items()}
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, item in enumerate(self.items):
            if 0 < len(item) < MIN_WORDS:
                self.short.setdefault(len(item), {}).setdefault(int(sequence_hashes(item, len(item))[0]), []).append(i)

    def _tables(self, members: list[int], size: int) -> list[tuple]:
        places = [np.arange(len(self.items[i]) - size + 1) for i in members]
        owner, place = np.repeat(members, [len(p) for p in places]), np.concatenate(places)
        per_item = [list(walk_signatures(self.items[i], p, size, self.recall)) for i, p in zip(members, places)]
        tables = []
        for signatures in map(np.concatenate, zip(*per_item)):
            order = np.argsort(signatures)
            bits = max(16, int(np.log2(len(order))) + 6)
            present = np.zeros(1 << bits, bool)
            present[signatures >> np.uint64(64 - bits)] = True
            tables.append((np.uint64(64 - bits), present, signatures[order], owner[order], place[order]))
        return tables

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct pairs of an item and the word where it would start."""
        found = [np.empty((0, 2), np.int64)]
        for size, tables in self.tables.items():
            for signatures, (shift, present, known, owner, place) in zip(
                    walk_signatures(words, starts, size, self.recall), tables):
                hits = np.flatnonzero(present[signatures >> shift])
                low, high = (np.searchsorted(known, signatures[hits], side) for side in ("left", "right"))
                many = high - low
                entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                found.append(np.stack([owner[entry], np.repeat(starts[hits], many) - place[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """``(text, item) -> (edits, first word)`` for every leak in the texts between ``offsets``."""
        lengths = np.diff(offsets)
        counts = -(-lengths // STRIDE)
        owner = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[:-1][owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        found = [np.empty((0, 2), np.int64)]
        for at in range(0, len(starts), SLICE_WORDS // STRIDE):
            part = starts[at:at + SLICE_WORDS // STRIDE]
            # A stretch of words is enough for its windows: a walk moves one word a step at most.
            stretch = words[part[0]:part[-1] + 2 * LARGEST_WINDOW]
            found.append(self.candidates(stretch, part - part[0]) + [0, part[0]])
        found = np.concatenate(found)
        found = found[np.argsort(found[:, 0], kind="stable")]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for group in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1):
            for at in range(0, len(group), 10_000):
                self._verify(words, offsets, group[at:at + 10_000], best)
        self._find_short(words, offsets, best)
        return best

    def _find_short(self, words: np.ndarray, offsets: np.ndarray, best: dict) -> None:
        """Add to ``best`` the first exact copy of each short item in each text."""
        for size, items in self.short.items():
            known, hashes = np.sort(np.array(list(items), np.uint64)), sequence_hashes(words, size)
            hits = np.flatnonzero(known.take(np.searchsorted(known, hashes), mode="clip") == hashes)
            texts = np.searchsorted(offsets, hits, "right") - 1
            inside = hits + size <= offsets[texts + 1]
            for at, text in zip(hits[inside].tolist(), texts[inside].tolist()):
                for item in items[int(hashes[at])]:
                    best.setdefault((text, item), (0, at - int(offsets[text])))

    def _verify(self, words: np.ndarray, offsets: np.ndarray, group: np.ndarray, best: dict) -> None:
        """Keep in ``best`` the candidates of one item that are leaks."""
        item, starts = int(group[0, 0]), group[:, 1]
        target = self.items[item]
        allowed = int(EDIT_RATE * len(target))
        middle = np.clip(starts + len(target) // 2, offsets[0], offsets[-1] - 1)
        texts = np.searchsorted(offsets, middle, "right") - 1
        places = starts[:, None] + np.arange(-allowed, len(target) + allowed)
        near = words.take(places, mode="clip")
        # Words of other texts count as word 0, which no item holds.
        near[(places < offsets[texts][:, None]) | (places >= offsets[texts + 1][:, None])] = 0
        known = np.unique(target)
        held = known.take(np.searchsorted(known, near), mode="clip") == near
        likely = np.flatnonzero(held.sum(axis=1) >= len(target) - allowed)
        edits, ends = edit_distances(target, near[likely])
        for i in np.flatnonzero(edits <= allowed).tolist():
            at, key = likely[i], (int(texts[likely[i]]), item)
            if key not in best or edits[i] < best[key][0]:
                first = starts[at] - allowed + ends[i] - len(target) - offsets[key[0]]
                best[key] = int(edits[i]), max(int(first), 0)


def edit_distances(item: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn ``item`` into some part of each row of ``stretches``, and where that part ends."""
    columns = np.arange(stretches.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(stretches), len(columns)), np.int32)
    for i, word in enumerate(item, 1):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (stretches != word), out=new[:, 1:])
        row = np.minimum.accumulate(new - columns, axis=1) + columns
    return row.min(axis=1), row.argmin(axis=1)


def item_indexes(benchmark: DataFrame, recall: float = RECALL) -> Iterator:
    """Broadcast indexes that cover ``benchmark`` (item_id, text) in blocks of about ``ITEM_BLOCK_BYTES``."""
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), spaced(F.col("text")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // ITEM_BLOCK_BYTES)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(
                ItemIndex([r.item_id for r in rows], [r.text for r in rows], recall))


def _batch_leaks(index, batch: pa.RecordBatch) -> dict[tuple[int, int], tuple[int, int]]:
    data, offsets = text_bytes(batch["_text"])
    words, ends = word_hashes(data, offsets, WORD_BYTES)
    return index.value.leaks(words, ends) if len(words) else {}


def find_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and benchmark item that it holds.

    ``edits`` is the distance in words, ``first_word`` about where the copy starts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced(F.col("text")).alias("_text"))
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for index in item_indexes(benchmark, recall):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _batch_leaks(index, batch)
                items = index.value
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array([text for text, _ in found], pa.int64())),
                    pa.array([items.ids[item] for _, item in found], pa.int64()),
                    pa.array([edits for edits, _ in found.values()], pa.int32()),
                    pa.array([len(items.items[item]) for _, item in found], pa.int32()),
                    pa.array([first for _, first in found.values()], pa.int64())],
                    names=["doc_id", "item_id", "edits", "item_words", "first_word"])
        out = out.unionByName(rows.mapInArrow(run, LEAKS))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    ship_package(docs.sparkSession)
    schema = docs.schema
    for index in item_indexes(benchmark, recall):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[text for text, _ in _batch_leaks(index, batch)]] = False
                kept = batch.filter(pa.array(clean))
                yield kept.select([c for c in batch.schema.names if c != "_text"])
        docs = docs.withColumn("_text", spaced(F.col("text"))).mapInArrow(run, schema)
    return docs
