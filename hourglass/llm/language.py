"""Language identification by cross-parsing against suffix automata.

A bounded sample of labelled text is kept per language and turned into a suffix
automaton, which recognises exactly the strings that occur in the sample. A text
is then cut, from left to right, into the longest pieces that the automaton still
recognises. Text in the sample's language needs few phrases, other text many;
``phrases * log2(sample length) / text length`` estimates the bits per character,
and the language with the fewest wins.

The automata are small tables, so a task walks thousands of text pieces in
lockstep with numpy. Long texts are parsed whole, in pieces of ``PIECE`` bytes
whose phrases are added up.

A text that is null, empty or has no letters, and any text when no labelled rows
exist, is ``und`` with score 0. Ties go to the first language in alphabetical
order. Repeated rows get equal answers. Only the text is used for a prediction;
other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.textscan import text_bytes
from hourglass.runtime import ship_package

SAMPLE_ROWS = 40
SAMPLE_CHARS = 400
PIECE = 256
SLICE = 1 << 22
UNKNOWN = "und"


@dataclass
class Profile:
    """The suffix automaton of one language's sample.

    ``steps[state * symbols + symbol]`` holds twice the next state's row start,
    plus one if a new phrase had to begin.
    """

    language: str
    steps: np.ndarray
    sample_length: int


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the automaton of all substrings of ``text``; -1 where there is none."""
    steps = np.full((2 * len(text) + 2, symbols), -1, np.int32)
    link, length = [-1], [0]
    last = 0
    for symbol in text.tolist():
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and steps[at, symbol] < 0:
            steps[at, symbol] = new
            at = link[at]
        if at >= 0:
            to = int(steps[at, symbol])
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(link)
                link.append(link[to])
                length.append(length[at] + 1)
                steps[copy] = steps[to]
                while at >= 0 and steps[at, symbol] == to:
                    steps[at, symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return steps[:len(link)]


def build_profiles(samples: dict[str, str]) -> tuple[np.ndarray, list[Profile]]:
    """The byte-to-symbol table and one profile per language of ``samples``.

    Symbol 0 is padding, 1 any byte that no sample holds, 2 every ASCII byte that is no letter.
    """
    data = {lang: np.frombuffer(text.encode(), np.uint8) for lang, text in sorted(samples.items()) if text}
    table = np.ones(256, np.uint8)
    held = np.unique(np.concatenate([*data.values(), np.empty(0, np.uint8)]))
    letters = held[((held >= ord("a")) & (held <= ord("z"))) | (held >= 128)]
    table[:128] = 2
    table[letters] = np.arange(3, 3 + len(letters))
    table[ord("a"):ord("z") + 1][table[ord("a"):ord("z") + 1] == 2] = 1
    symbols = 3 + len(letters)
    profiles = []
    for lang, text in data.items():
        steps = suffix_automaton(table[text], symbols)
        fresh = steps < 0
        steps = np.where(fresh, np.maximum(steps[0], 0), steps).astype(np.int64) * symbols * 2 + fresh
        steps[:, 0] = 0
        profiles.append(Profile(lang, steps.astype(np.int32 if steps.max() < 2**31 else np.int64).ravel(), len(text)))
    return table, profiles


def count_phrases(pieces: np.ndarray, profile: Profile) -> np.ndarray:
    """Phrases that each column of ``pieces`` (symbols by place and piece) is cut into."""
    state = np.zeros(pieces.shape[1], profile.steps.dtype)
    phrases = np.zeros(pieces.shape[1], np.int32)
    for symbols in pieces:
        state >>= 1
        state += symbols
        state = profile.steps.take(state)
        phrases += state & 1
        state &= -2
    return phrases


def bits_per_byte(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, profiles: list[Profile]) -> np.ndarray:
    """Cross-parsing entropy ``[text, language]`` of the texts between ``offsets``."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ends = offsets[:-1][owner] + first * PIECE, offsets[1:][owner]
    phrases = np.zeros((len(lengths), len(profiles)))
    for at in range(0, len(owner), SLICE // PIECE):
        part = slice(at, at + SLICE // PIECE)
        places = starts[part] + np.arange(PIECE)[:, None]
        pieces = np.where(places < ends[part], table[data.take(places, mode="clip")], 0)
        for i, profile in enumerate(profiles):
            phrases[:, i] += np.bincount(owner[part], count_phrases(pieces, profile), len(lengths))
    sizes = np.log2([p.sample_length + 2 for p in profiles])
    return (phrases + 1) * sizes / np.maximum(lengths, 1)[:, None]


def labelled_samples(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Lower-case sample text per language: a passage of ``chars`` characters from each of ``rows`` rows.

    Rows, and where in a text its passage starts, are picked by a hash of the text, so
    any part of any text can be learned from. The sample is bounded by these two
    parameters and the number of languages.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    passage = F.pmod(F.hash("text"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    picked = (labelled.filter(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("lang", "text")
              .withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= rows)
              .select("lang", F.lower(F.substr("text", passage, F.lit(chars))).alias("text")))
    samples: dict[str, list[str]] = {}
    for row in picked.collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(sorted(texts)) for lang, texts in samples.items()}


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (text, lang).

    ``score`` (0 to 1) is the share of bits that the winner saves against the
    runner-up, or 1 if only one language is known.
    """
    ship_package(docs.sparkSession)
    table, profiles = build_profiles(labelled_samples(labelled))
    model = docs.sparkSession.sparkContext.broadcast((table, profiles))
    parsed = docs.withColumn("_text", F.when(has_letters(F.col("text")), F.lower("text")))
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return parsed.mapInArrow(_predict(model), schema)


def _predict(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, profiles = model.value
        names = np.array([p.language for p in profiles] + [UNKNOWN], object)
        for batch in batches:
            data, offsets = text_bytes(batch["_text"])
            best, score = np.full(len(batch), len(profiles)), np.zeros(len(batch))
            if profiles:
                bits = bits_per_byte(data, offsets, table, profiles)
                known = np.diff(offsets) > 0
                ranked = np.sort(bits, axis=1)
                best[known] = bits.argmin(axis=1)[known]
                score[known] = 1 - ranked[known, 0] / ranked[known, 1] if len(profiles) > 1 else 1
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in batch.schema.names if c != "_text"] + [pa.array(names[best], pa.string()), pa.array(score)],
                names=[c for c in batch.schema.names if c != "_text"] + ["lang_pred", "score"])
    return run
