"""Near-duplicate groups by b-bit MinHash with exact confirmation.

A document's set holds its distinct runs of ``SHINGLE_WORDS`` words (A-Z lower-cased,
split at ASCII white space); a shorter text is one run. Two documents are linked when
their sets have a similarity of ``SIMILARITY`` or more, and linked documents form
groups.

Each set gets ``BANDS * BAND_ROWS`` minima. The minima of a band form a bucket key, and
documents that share a bucket are candidates. Of every minimum the two lowest bits are
kept and packed; the share of equal pairs of bits, corrected for chance collisions,
estimates the similarity and discards most candidates. The rest are confirmed on their
full sets.

Documents with equal sets are represented by one of them. Buckets can hold a large part
of all documents, so members are first compared with one leader per bucket, in
``LEADER_ROUNDS`` rounds with other leaders. That joins almost all groups. What remains
are pairs in one bucket but in different groups. Similar texts meet in many buckets, so
buckets with the same largest group are put together, and their members are looked at once.
A prefix filter comes first: shingles common among them, as in pages made from one template,
are put last, and two sets can only be similar if they share one among their first. Members
that share none of those with another group have no link to find and drop out. The others
are compared by their estimates and full sets, which loses no link.

A null or empty text, or one of white space only, has an empty set and is linked with
nothing. Repeated rows, and different texts under one id, count as one document for
linking. A row without an id takes the group of equal texts that have one. An empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import components
from hourglass.llm.textscan import mix_bits, sequence_hashes, text_bytes, word_hashes
from hourglass.runtime import ship_package
from hourglass.sources.sinks import Scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
BANDS, BAND_ROWS = 40, 5
LEADER_ROUNDS = 2
# Members of joined buckets, each from another group, whose majority tells their common shingles.
REFERENCES = 5
# Members of joined buckets that one task compares with those outside the largest group.
PART_MEMBERS = 500
# Four standard deviations of the estimate at the threshold.
MARGIN = 0.147
SLICE_SHINGLES = 1 << 15

_SEPARATORS = {0x20, *range(0x09, 0x0E)}
WORD_BYTES = np.array([0 if b in _SEPARATORS else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
# Byte 0 belongs to words, while class 0 stands for separators; 0x20 is free to stand for it.
WORD_BYTES[0] = 0x20

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_ROW_FACTORS = _RANDOM.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)

SIGNATURES = ("doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, "
              "low array<long>, high array<long>")


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and each text's offset among them."""
    data, offsets = text_bytes(column)
    words, ends = word_hashes(data, offsets, WORD_BYTES)
    runs = sequence_hashes(words, SHINGLE_WORDS)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        short = b - a < SHINGLE_WORDS
        found = sequence_hashes(words[a:b], b - a)[:1] if short else runs[a:b - SHINGLE_WORDS + 1].copy()
        found.sort()
        sets.append(found[np.flatnonzero(np.diff(found, prepend=~found[:1]))] if len(found) > 1 else found)
    sizes = np.array([len(x) for x in sets], np.int64)
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values ``[set, function]``; sets must not be empty."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, len(_FACTORS)), np.uint32)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_SHINGLES, "right")) - 1)
        part, starts = values[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]
        work = np.empty_like(part)
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            np.multiply(part, factor, out=work)
            np.add(work, shift, out=work)
            out[first:last, k] = np.minimum.reduceat(work, starts)
        first = last
    return out


def _nested(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width), pa.int32()),
                                    pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), np.uint8)
    packed = np.packbits(bits, axis=1)
    wide[:, :packed.shape[1]] = packed
    return wide.view(np.uint64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = shingle_sets(batch["text"])
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        starts = offsets[full]
        lowest = minima(hashes, np.append(starts, offsets[-1]))
        prints = [np.add.reduceat(mix_bits(hashes ^ np.uint64(salt)), starts).view(np.int64) for salt in (1, 2)]
        bands = mix_bits((lowest.reshape(-1, BANDS, BAND_ROWS) * _ROW_FACTORS).sum(axis=2, dtype=np.uint64)
                         + np.arange(BANDS, dtype=np.uint64))
        bits = lowest * np.uint32(0x9E3779B1) >> np.uint32(30)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(full)), pa.array(np.diff(offsets)[full]), *map(pa.array, prints),
             _nested(bands), _nested(_packed((bits & 1).astype(bool))), _nested(_packed(bits > 1))],
            names=["doc_id", "n_shingles", "print1", "print2", "bands", "low", "high"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = shingle_sets(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["node", "shingles"])


def estimate(a: str, b: str) -> Column:
    """Similarity of the packed signatures of aliases ``a`` and ``b``, corrected for a quarter of chance matches."""
    words = -(-BANDS * BAND_ROWS // 64)
    differing = sum((F.bit_count(
        F.get(F.col(f"{a}.low"), F.lit(i)).bitwiseXOR(F.get(F.col(f"{b}.low"), F.lit(i))).bitwiseOR(
            F.get(F.col(f"{a}.high"), F.lit(i)).bitwiseXOR(F.get(F.col(f"{b}.high"), F.lit(i)))))
        for i in range(words)), F.lit(0))
    return ((1 - differing / (BANDS * BAND_ROWS)) - 0.25) / 0.75


def likely(a: str, b: str) -> Column:
    """Whether the sets behind two signatures can be similar enough, by their sizes and the estimate."""
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * SIMILARITY
    return sizes & (estimate(a, b) >= SIMILARITY / 100 - MARGIN)


def similar(a: str, b: str) -> Column:
    """Whether two full sets are similar enough."""
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * SIMILARITY


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The groups (a, b) joined by those ``pairs`` (x, y, x_group, y_group) whose full sets are similar enough."""
    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "xy")
    both = pairs.join(one, "x").join(other, "y")
    return both.filter(similar("x_set", "y_set")).select(F.col("x_group").alias("a"), F.col("y_group").alias("b")).distinct()


def promising(pairs: DataFrame, signs: DataFrame) -> DataFrame:
    """The ``pairs`` (x, y, ...) that their signatures don't rule out."""
    return (pairs.join(signs.alias("s"), F.col("x") == F.col("s.node")).join(signs.alias("t"), F.col("y") == F.col("t.node"))
            .filter(likely("s", "t")).select(*pairs.columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links reach; ``kept`` marks the row that has it.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(rows.mapInArrow(_sign, SIGNATURES))
    equal = signed.groupBy("print1", "print2").agg(F.min("doc_id").alias("node"))
    nodes = materialize(signed.join(equal, ["print1", "print2"]).filter(F.col("doc_id") == F.col("node"))
                        .drop("doc_id", "print1", "print2"))
    links = group_links(nodes, rows)
    found = signed.select("doc_id", "n_shingles", "print1", "print2").join(equal, ["print1", "print2"])
    groups = found.join(links, "node", "left").select(
        F.col("doc_id").alias("_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    alone = rows.select("doc_id").exceptAll(groups.select("_id")).select(
        F.col("doc_id").alias("_id"), F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return groups.unionByName(alone).select(
        F.col("_id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def group_links(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``node, component`` of every node that shares a bucket; the component is the smallest node that links reach."""
    scratch = Scratch()
    entries = nodes.select("node", F.explode("bands").alias("key"))
    # The documents of one bucket.
    bucket = Window.partitionBy("key")
    members = scratch.store(entries.withColumn("n", F.count(F.lit(1)).over(bucket)).filter("n > 1").drop("n"))
    signs = nodes.drop("bands")
    groups = scratch.store(members.select("node").distinct().withColumn("component", F.col("node")))
    sets = scratch.store(rows.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                         .mapInArrow(_sets, "node long, shingles array<long>"))
    for round_number in range(LEADER_ROUNDS):
        pairs = promising(leader_pairs(members.join(groups, "node"), round_number), signs)
        groups = joined(groups, confirmed(pairs, sets), scratch)
    rest = scratch.store(unsettled(members.join(groups, "node")))
    left = scratch.store(rest.join(comparable(rest, sets), ["key", "node"], "left_semi"))
    groups = joined(groups, links_across(left, signs.join(sets, "node")), scratch)
    scratch.drop(members, sets, rest, left)
    return groups


def joined(groups: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``groups`` (node, component) after ``links`` between components; replaces the stored table."""
    merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    after = scratch.store(groups.join(merged, "component", "left")
                          .select("node", F.coalesce("_joined", "component").alias("component")))
    scratch.drop(groups)
    return after


def leader_pairs(grouped: DataFrame, round_number: int) -> DataFrame:
    """Each bucket member (key, node, component) with the bucket's leader of this round, if in another group."""
    leader = F.min_by(F.struct("node", "component"), F.xxhash64("key", "node", F.lit(round_number)))
    leaders = grouped.groupBy("key").agg(leader.alias("leader"))
    return (grouped.join(leaders, "key").filter(F.col("component") != F.col("leader.component"))
            .select(F.col("node").alias("x"), F.col("leader.node").alias("y"), F.col("component").alias("x_group"),
                    F.col("leader.component").alias("y_group")).distinct())


def unsettled(grouped: DataFrame) -> DataFrame:
    """``key, node, component`` of the members of buckets that hold several groups; the key is the largest of these."""
    parts = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
             .filter("groups > 1").select("key", F.col("top.component").alias("largest")))
    return grouped.join(mixed, "key").select(F.col("largest").alias("key"), "node", "component").distinct()


def links_across(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups (a, b) joined by similar members of ``rest`` (key, node, component) under one key.

    One of two groups is not the largest, which is the key, so only members outside that one
    look for partners. These are dealt into parts, each of which meets all who look. ``texts``
    has the signatures and full sets, so that the join itself confirms its pairs.
    """
    parts = rest.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / PART_MEMBERS).cast("int").alias("parts"))
    full = rest.join(parts, "key").join(texts, "node")
    outside = full.filter(F.col("component") != F.col("key")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    partners = full.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    # Of two members outside the largest group, the pair is taken once.
    once = (F.col("y.component") == F.col("y.key")) | (F.col("x.node") < F.col("y.node"))
    both = outside.alias("x").join(partners.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part"))
                                   & (F.col("x.component") != F.col("y.component")) & once
                                   & likely("x", "y") & similar("x.shingles", "y.shingles"))
    return both.select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct()


def common_shingles(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, common``: the shingles that most reference members under a key hold."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "component"), "component")
    chosen = (rest.groupBy("key", "component").agg(F.min("node").alias("node"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= REFERENCES))
    held = chosen.join(sets, "node").select("key", F.explode("shingles").alias("shingle")).groupBy("key", "shingle").count()
    return held.filter(F.col("count") * 2 > REFERENCES).groupBy("key").agg(F.collect_list("shingle").alias("common"))


def comparable(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, node`` of members that share one of their first shingles with another group under their key.

    Shingles are ordered by whether they are common under the key, then by hash. With a
    similarity of s or more, the first shared one comes after at most (1 - s) of the
    larger set and at most (1 - s) / (1 + s) of the smaller one.
    """
    n, common = F.size("shingles"), F.coalesce("common", F.array().cast("array<bigint>"))
    ordered = F.concat(F.array_except("shingles", common), F.array_intersect("shingles", common))
    first = F.slice(ordered, F.lit(1), F.floor(n * (100 - SIMILARITY) / 100).cast("int") + 1)
    firsts = (rest.join(common_shingles(rest, sets), "key", "left").join(sets, "node")
              .select("key", "node", "component", n.alias("n"), F.posexplode(first).alias("place", "shingle"))
              .select("key", "node", "component", F.xxhash64("key", "shingle").alias("token"),
                      (F.col("place") <= F.floor(F.col("n") * (100 - SIMILARITY) / (100 + SIMILARITY))).alias("early")))
    shared = (firsts.groupBy("token").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.max("early").alias("early"))
              .filter(F.col("early") & (F.col("a") < F.col("b"))).select("token"))
    return firsts.join(shared, "token", "left_semi").select("key", "node").distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; of equal rows under its id, one stays.

    Rows without an id have no place in a group and stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    kept = groups.filter(F.col("kept") & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id")).distinct()
    same = Window.partitionBy("doc_id").orderBy("_text")
    named = (docs.join(kept, F.col("doc_id") == F.col("_id"), "left_semi").withColumn("_text", F.xxhash64("text"))
             .withColumn("_before", F.lag("_text").over(same))
             .filter(F.col("_before").isNull() | (F.col("_before") != F.col("_text"))))
    return named.select(*docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))
