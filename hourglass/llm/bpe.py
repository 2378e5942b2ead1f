"""Byte-level BPE by dynamic programming over prefixes.

However a byte string goes on, the encoding of each of its prefixes ends in one certain
token. Storing that last token for every prefix is enough to encode: the tokens are read
off backwards, each one leading to the prefix before it. The last token of a prefix is
the only vocabulary entry that it ends in and that is *stable* next to the last token
of the prefix before: merging the bytes of both gives back just these two tokens.

As a prefix never looks ahead, bytes can be appended without encoding the rest again, and
after an edit only the prefixes from there on are found anew, until they agree with the
old ones over the length of the longest token.

Texts are first split by a pattern, and each match is encoded by itself. Ids are stored as
little-endian unsigned 32-bit integers. Null texts count as empty and have no ids. Very long
texts and matches take time and memory in proportion to their length. Repeated rows are
encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourglass.llm.batches import text_slices
from hourglass.runtime import ship_package

# The split pattern of the vocabulary: contractions, then words, numbers and signs with one
# leading space, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
KNOWN_PIECES = 1 << 19


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of both, the token in base64."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Tokens by rank, and how each one is merged from two others."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.joined: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        # Ids of mergeable tokens by their bytes, and None for all other ends of them.
        self.ends: dict[bytes, int | None] = {}
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            if len(token) == 1 or self._merge(rank, token):
                for i in range(1, len(token)):
                    self.ends.setdefault(token[i:], None)
                self.ends[token] = rank

    def _merge(self, rank: int, token: bytes) -> bool:
        for i in range(1, len(token)):
            pair = self.ends.get(token[:i]), self.ends.get(token[i:])
            if None not in pair and self.stable(*pair):
                self.joined[pair] = rank
                self.halves[rank] = pair
                return True
        return False

    def stable(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        Takes back the merges that made them, latest first. A merge across the border that
        comes before the one taken back would have happened instead. Of equal merges, the
        left one comes first.
        """
        before = len(self.tokens) + 1
        while self.joined.get((left, right), before) >= before:
            if left in self.halves and (left > right or right not in self.halves):
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]
            else:
                return True
        return False


class EncodedBytes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``."""
        old, shift = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start + 1]
        alike = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            alike = alike + 1 if end > start + len(new) and self.last[end] == old[end - shift] else 0
            if alike == self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                break

    def _last_token(self, end: int) -> int:
        ends, last, data = self.vocabulary.ends, self.last, self.data
        for begin in range(end - 1, -1, -1):
            part = data[begin:end]
            if part not in ends:
                break
            token = ends[part]
            if token is not None and (begin == 0 or self.vocabulary.stable(last[begin], token)):
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class PieceIds(dict):
    """Packed ids of matches of the split pattern; forgets all of them when there are too many."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else EncodedBytes(self.vocabulary, data).ids()
        packed = np.array(ids, "<u4").tobytes()
        if len(data) <= self.vocabulary.longest:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def _ids_column(texts: pa.Array, pieces: PieceIds, split: regex.Pattern) -> pa.Array:
    return pa.array([b"".join(map(pieces.__getitem__, split.findall(text.as_py() or ""))) for text in texts], pa.binary())


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``token_ids``, packed, in place of ``text``.

    ``ranks`` is the content of a rank file: one base64 token and its rank on each line. A
    column ``token_ids`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A worker keeps the ids it has found for its next tasks.
    pieces = spark.sparkContext.broadcast(PieceIds(Vocabulary(read_ranks(ranks))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in text_slices(batches, "text"):
            ids = _ids_column(batch["text"], pieces.value, split)
            yield batch.drop_columns(["text"]).append_column("token_ids", ids)

    docs = docs.drop("token_ids")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("token_ids", T.BinaryType())]))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for; null ids stand for none."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks).items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "token_ids"):
            texts = [b"".join(map(tokens.value.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                     for ids in batch["token_ids"]]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
