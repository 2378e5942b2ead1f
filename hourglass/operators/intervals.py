"""Interval operators over sessions: sweeps, merges, overlaps and successors.

A session covers ``[start_at, end)`` where an open session ends at ``as_of``;
a session with ``end <= start_at`` covers nothing. All operators here work on
the whole table sorted by key and time with range partitioning, so a user or
project with a huge history is spread over many tasks:

* open/close events summed with ``prefix_sums``: the events of each key sum to
  zero, so the global running sum is the key's running count;
* successors and pair enumeration by global position, turning "the next row of
  the same user" into an equi-join on a unique position.

No operator joins a key with itself, so nothing emits all pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.scan import global_position, prefix_sums


def covered(sessions: DataFrame, as_of) -> DataFrame:
    """Non-empty session intervals with ``end`` = end_at, or ``as_of`` when open."""
    return (sessions.withColumn("end", F.coalesce(F.col("end_at"), C.ts_lit(as_of)))
            .filter(F.col("end") > F.col("start_at")))


def merge_intervals(intervals: DataFrame, key: str, start: str, end: str, tag: str) -> DataFrame:
    """Union of intervals per ``key`` as maximal intervals; touching intervals merge.

    Returns ``key, interval_start, interval_end, sessions`` (intervals merged).
    """
    ev = (intervals.select(F.col(key).alias("k"), F.col(start).alias("t"), F.lit(1).alias("delta"),
                           F.col(tag).alias("tag"))
          .unionByName(intervals.select(F.col(key).alias("k"), F.col(end).alias("t"),
                                        F.lit(-1).alias("delta"), F.col(tag).alias("tag"))))
    ev = ev.withColumn("is_start", (F.col("delta") == 1).cast("long"))
    # Opens sort before closes at the same instant, so touching intervals merge.
    order = [F.col("k").asc_nulls_first(), F.col("t"), F.col("delta").desc(), F.col("tag")]
    run = prefix_sums(ev, order, {"depth": "delta", "opened": "is_start"})
    edges = run.filter(((F.col("delta") == 1) & (F.col("depth") == 1))
                       | ((F.col("delta") == -1) & (F.col("depth") == 0)))
    # Edges alternate open, close, open, close... in the same global order.
    edges = global_position(edges, order, "p")
    opens = edges.filter(F.col("delta") == 1).select(
        "k", F.col("p"), F.col("t").alias("interval_start"), F.col("opened").alias("o1"))
    closes = edges.filter(F.col("delta") == -1).select(
        (F.col("p") - 1).alias("p"), F.col("t").alias("interval_end"), F.col("opened").alias("o2"))
    return (opens.join(closes, "p")
            .select(F.col("k").alias(key), "interval_start", "interval_end",
                    (F.col("o2") - F.col("o1") + 1).cast("long").alias("sessions")))


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str, tag: str) -> DataFrame:
    """Pairs of intervals of the same ``key`` that overlap (touching ones do not).

    Intervals are numbered in ``(key, start, tag)`` order. The intervals that
    overlap ``A`` and come after it are exactly those numbered ``pos(A)+1 ..
    P(A)``, where ``P(A)`` counts the starts before ``A``'s end; both numbers
    come from one sorted pass. Only real pairs are generated.
    """
    starts = intervals.select(F.col(key).alias("k"), F.col(start).alias("t"), F.lit(1).alias("kind"),
                              F.col(tag).alias("tag"), F.lit(1).cast("long").alias("v"),
                              F.col(start).alias("s"), F.col(end).alias("e"))
    probes = intervals.select(F.col(key).alias("k"), F.col(end).alias("t"), F.lit(0).alias("kind"),
                              F.col(tag).alias("tag"), F.lit(0).cast("long").alias("v"),
                              F.col(start).alias("s"), F.col(end).alias("e"))
    # A probe at instant t sorts before starts at t: a start at another's end does not overlap.
    order = [F.col("k").asc_nulls_first(), F.col("t"), F.col("kind"), F.col("tag")]
    run = prefix_sums(starts.unionByName(probes), order, {"n": "v"})
    pos = run.filter(F.col("kind") == 1).select("k", "tag", "s", "e", F.col("n").alias("pos"))
    reach = run.filter(F.col("kind") == 0).select("tag", F.col("n").alias("reach"))
    firsts = pos.join(reach, "tag").filter(F.col("reach") > F.col("pos"))
    cand = firsts.select("k", F.col("tag").alias("a"), F.col("e").alias("ea"),
                         F.explode(F.sequence(F.col("pos") + 1, F.col("reach"))).alias("pos"))
    seconds = pos.select("pos", F.col("tag").alias("b"), F.col("s").alias("sb"),
                         F.col("e").alias("eb"))
    pairs = cand.join(seconds, "pos")
    return pairs.select(
        F.col("k").alias(key),
        F.least("a", "b").alias("first_id"), F.greatest("a", "b").alias("second_id"),
        (C.micros(F.least("ea", "eb")) - C.micros("sb")).alias("overlap_micros"))


def successors(rows: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Each row with the next row of the same ``key`` in ``order_cols`` order (prefixed ``next_``)."""
    order = [F.col(key).asc_nulls_first()] + [F.col(c) for c in order_cols]
    numbered = global_position(rows, order, "_pos")
    nxt = numbered.select(*[F.col(c).alias(f"next_{c}") for c in rows.columns],
                          (F.col("_pos") - 1).alias("_pos"))
    return (numbered.join(nxt, "_pos")
            .filter(F.col(key).eqNullSafe(F.col(f"next_{key}")))
            .drop("_pos"))


def sweep_peaks(pieces: DataFrame, key: list[str], start: str, end: str, tag: str) -> DataFrame:
    """Largest number of simultaneously open intervals per ``key`` and the earliest instant of it."""
    cols = [F.col(k) for k in key]
    ev = (pieces.select(*cols, F.col(start).alias("t"), F.lit(1).alias("delta"), F.col(tag).alias("tag"))
          .unionByName(pieces.select(*cols, F.col(end).alias("t"), F.lit(-1).alias("delta"),
                                     F.col(tag).alias("tag"))))
    # Closes sort before opens at the same instant: [a, b) and [b, c) never overlap.
    order = [F.col(k).asc_nulls_first() for k in key] + [F.col("t"), F.col("delta"), F.col("tag")]
    run = prefix_sums(ev, order, {"depth": "delta"})
    best = (run.filter(F.col("delta") == 1)
            .groupBy(*key)
            .agg(F.max(F.struct(F.col("depth"), F.negative(C.micros("t")).alias("neg_t"))).alias("b")))
    return best.select(*key, F.col("b.depth").cast("long").alias("peak"),
                       F.timestamp_micros(F.negative(F.col("b.neg_t"))).alias("peak_at"))
