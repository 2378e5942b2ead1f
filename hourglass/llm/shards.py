"""Sharding by balanced label propagation.

Documents that belong together share a group, and a document may be in several: one
for its text and one for each long passage that others hold too. Documents in groups are
lined up by one of their groups and cut into equal runs, so most groups start in one shard.
In each round, a document asks to move to the shard that holds most members of its groups.
All moves that fit are granted at once: a shard takes in as many as it has room for, given
those who leave it. Half of the groups may only move up in a round and the other half only
down, or linked documents would swap places. Rounds go on until two of them bring less than
a hundredth of the members to the rest of their groups.

Documents without a group fill the room that is left. They stand at both ends of each shard,
so that the last, even cuts fall between them and not within groups.

At last, documents are put in order of shard and group and cut into equal runs,
which makes the counts differ by one at most and gives each document its slot.

A group may hold most of the documents: it is only ever counted per shard. One that is
larger than a shard is at home in each shard it starts in. Null texts form a group like
any other text. Repeated rows each get a slot. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.repeats import anchored_runs
from hourglass.llm.textscan import text_bytes
from hourglass.operators.scan import global_position
from hourglass.runtime import ship_package
from hourglass.sources.sinks import Scratch

ROOM = 0.05
LEAST_GAIN = 0.01
SPAN = 16


def cut_evenly(rows: DataFrame, order: list[Column], shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: equal runs of the rows in ``order``."""
    placed = global_position(rows, order, "_p", total="_n")
    return (placed.withColumn("shard", F.expr(f"((_p - 1) * {shards}) div _n").cast("int"))
            .withColumn("slot", F.expr(f"_p - 1 - (shard * _n + {shards - 1}) div {shards}"))
            .drop("_p", "_n"))


def gather_groups(links: DataFrame, shards: int) -> DataFrame:
    """``node, label, side, start`` of every node of ``links`` (node, group_id).

    ``label`` is the shard that holds most members of the node's groups, if they fit. In order
    of ``side`` and ``start``, members of a group are side by side, and nodes without one are
    at both ends.
    """
    scratch = Scratch()
    links = scratch.store(links.distinct())
    everyone = links.select("node").distinct().count()
    sizes = links.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    members = links.join(sizes, "group_id")
    starts = members.groupBy("node").agg(F.min(F.xxhash64("group_id")).alias("start"))
    labels = scratch.store(cut_evenly(starts, [F.col("start"), F.col("node")], shards)
                           .select("node", "start", F.col("shard").alias("label")))
    grouped = labels.count()
    # A group larger than a shard is at home wherever it starts.
    home_group = F.when(F.col("members") * shards > everyone, F.xxhash64("group_id", "label")).otherwise(F.col("group_id"))
    shared = scratch.store(members.join(labels, "node").select("node", home_group.alias("group_id")))
    # Without nodes to fill shards up, a shard needs some room to take in a group before others leave.
    capacity = max(everyone, grouped * (1 + ROOM)) / shards
    wanted, before = grouped * LEAST_GAIN, None
    for turn in count():
        held = scratch.store(shared.join(labels, "node").groupBy("group_id").agg(
            F.array(*[F.count_if(F.col("label") == s) for s in range(shards)]).alias("held")))
        astray = held.select(F.sum(F.aggregate("held", F.lit(0).cast("long"), lambda a, n: a + n) - F.array_max("held"))).first()[0] or 0
        if turn % 2 == 0:
            if astray == 0 or (before is not None and before - astray <= wanted):
                break
            before = astray
        moved = scratch.store(_moved(labels, shared.join(held, "group_id"), capacity, shards, turn))
        scratch.drop(labels, held)
        labels = moved
    scratch.drop(shared, held)
    return _filled(links, labels, everyone, shards)


def _moved(labels: DataFrame, held: DataFrame, capacity: float, shards: int, turn: int) -> DataFrame:
    """``labels`` after one round."""
    # All members of a group break a tie between shards in the same way.
    votes = [F.sum(F.get("held", F.lit(s)) + F.pmod(F.xxhash64("group_id", F.lit(s)), F.lit(1000)) / 1e7) for s in range(shards)]
    homes = (held.groupBy("node").agg(F.array(*votes).alias("votes"))
             .select("node", (F.array_position("votes", F.array_max("votes")) - 1).cast("int").alias("home")))
    upwards = F.pmod(F.col("start") + turn, F.lit(2)) == 0
    wishes = (labels.join(homes, "node")
              .withColumn("home", F.when((F.col("home") > F.col("label")) == upwards, F.col("home")).otherwise(F.col("label"))))
    # At most shards * shards rows: one for each pair of shards.
    flows = {(r.label, r.home): r.n for r in wishes.groupBy("label", "home").agg(F.count(F.lit(1)).alias("n")).collect()}
    granted = [(label, home, share) for (label, home), share in grant(flows, capacity).items()]
    quota = labels.sparkSession.createDataFrame(granted, "label int, home int, share double")
    chance = F.pmod(F.xxhash64("start", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    return wishes.join(F.broadcast(quota), ["label", "home"], "left").select(
        "node", "start", F.when(chance < F.col("share"), F.col("home")).otherwise(F.col("label")).alias("label"))


def grant(flows: dict[tuple[int, int], int], capacity: float) -> dict[tuple[int, int], float]:
    """The share of each flow between two different shards that leaves no shard above ``capacity``.

    ``flows`` counts who wants to go from one shard to another, or to stay. A shard that is too
    full already takes nobody in.
    """
    shares = {pair: 1.0 for pair in flows if pair[0] != pair[1]}
    while True:
        full = False
        for shard in {home for _, home in shares}:
            present = sum(n for (label, _), n in flows.items() if label == shard)
            leaving = sum(flows[pair] * share for pair, share in shares.items() if pair[0] == shard)
            coming = sum(flows[pair] * share for pair, share in shares.items() if pair[1] == shard)
            if coming > 0.5 and present - leaving + coming > capacity + 0.5:
                fits = max(0.0, capacity - present + leaving) / coming
                shares = {pair: share * fits if pair[1] == shard else share for pair, share in shares.items()}
                full = True
        if not full:
            return shares


def _filled(links: DataFrame, labels: DataFrame, everyone: int, shards: int) -> DataFrame:
    """``labels`` and the nodes of ``links`` without a group, dealt out by the room in each shard."""
    sizes = {r.label: r.n for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    room = [max(0.0, everyone / shards - sizes.get(s, 0)) for s in range(shards)]
    place = F.pmod(F.xxhash64("node", F.lit("place")), F.lit(1 << 30)) / (1 << 30) * sum(room)
    label = sum((F.when(place >= sum(room[:s]), 1).otherwise(0) for s in range(1, shards)), F.lit(0))
    alone = links.select("node").distinct().join(labels, "node", "left_anti").select(
        "node", label.cast("int").alias("label"), (F.pmod(F.xxhash64("node"), F.lit(2)) * 2).cast("int").alias("side"),
        F.xxhash64("node").alias("start"))
    return labels.select("node", "label", F.lit(1).alias("side"), "start").unionByName(alone)


def even_shards(rows: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``rows`` (node, group_id, doc_id, ...) with ``shard`` and ``slot``; counts of shards differ by one at most."""
    order = [F.col(c) for c in ("label", "side", "start", "group_id", "doc_id")]
    return cut_evenly(rows.join(gather_groups(links, shards), "node"), order, shards).drop("node", "label", "side", "start")


def shard_equal_texts(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, group_id, copy, shard, slot`` of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 length plus one; ``copy`` numbers rows with equal id and text.
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group_id"))
    same = Window.partitionBy("doc_id", "group_id").orderBy("size")
    rows = (rows.withColumn("copy", F.row_number().over(same))
            .withColumn("node", F.xxhash64("doc_id", "group_id", "copy")))
    return even_shards(rows, rows.select("node", "group_id"), shards)


def passage_links(rows: DataFrame) -> DataFrame:
    """``node, group_id`` for passages of ``rows`` (node, text).

    Of each ``SPAN`` neighbouring anchors in a text, the one with the smallest hash stands
    for its passage, so texts that share that many anchors in a row have a group in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            first, _, low = anchored_runs(data, offsets)
            owner = np.searchsorted(offsets, first, "right") - 1
            inside = owner[:max(0, len(owner) - SPAN + 1)] == owner[SPAN - 1:]
            for n in (1, 2, 4, 8):
                low = np.minimum(low[:-n], low[n:])
            owner, low = owner[:len(inside)][inside], low[inside].astype(np.int64)
            fresh = (np.diff(owner, prepend=-1) != 0) | (np.diff(low, prepend=-1) != 0)
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(owner[fresh])), pa.array(low[fresh])],
                                             names=["node", "group_id"])

    ship_package(rows.sparkSession)
    return rows.select("node", "text").mapInArrow(run, "node long, group_id long")


def with_shards(docs: DataFrame, shards: int = 8, order: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; equal texts and texts that share long passages are kept together.

    With ``order``, a column of ``docs``, slots follow it within each shard.
    """
    same = Window.partitionBy("doc_id", "_group").orderBy(order or "_group")
    keyed = docs.withColumn("_group", F.xxhash64("text")).withColumn("_copy", F.row_number().over(same))
    # Rows with equal id and text are one node.
    node = F.xxhash64("doc_id", F.xxhash64("text")).alias("node")
    rows = keyed.select(F.xxhash64("doc_id", "_group").alias("node"), "doc_id", F.col("_group").alias("group_id"), "_copy",
                        *([F.col(order).alias("_order")] if order else []))
    links = rows.select("node", "group_id").unionByName(passage_links(docs.select(node, "text")))
    placed = even_shards(rows, links, shards)
    if order:
        # The shards have their final sizes, so the same cuts fall between them again.
        within = [F.col(c) for c in ("_shard", "_order", "group_id", "doc_id", "_copy")]
        placed = cut_evenly(placed.drop("slot").withColumnRenamed("shard", "_shard"), within, shards)
    found = placed.select(
        F.col("doc_id").alias("_id"), F.col("group_id").alias("_g"), F.col("_copy").alias("_c"), "shard", "slot")
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_group") == F.col("_g")) & (F.col("_copy") == F.col("_c"))
    return keyed.join(found, match).select(*[keyed[c] for c in docs.columns], found["shard"], found["slot"])
