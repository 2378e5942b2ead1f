"""Choosing rows one at a time under uniqueness rules, without going through them one at a time.

Rows come in order, and a row is admitted if no admitted row before it has one of its keys.
In each round, the rows that are first for all of their keys are admitted, and the rows that share
a key with them leave. Only minima for each key are shuffled, so any number of rows may want a key,
and a rule with one key for each row needs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import Scratch, materialize


def admit(wishes: DataFrame) -> DataFrame:
    """The ``wishes`` (place, rule, key) of admitted rows; ``place`` orders and names the rows."""
    scratch = Scratch()
    left, admitted = scratch.store(wishes), None
    while not left.isEmpty():
        first = left.groupBy("rule", "key").agg(F.min("place").alias("first"))
        winners = (left.join(first, ["rule", "key"]).groupBy("place").agg(F.min(F.col("place") == F.col("first")).alias("wins"))
                   .filter("wins").select("place"))
        taken = materialize(left.join(winners, "place", "left_semi"))
        admitted = taken if admitted is None else admitted.unionByName(taken)
        out = left.join(taken.select("rule", "key"), ["rule", "key"], "left_semi").select("place").distinct()
        before, left = left, scratch.store(left.join(out, "place", "left_anti"))
        scratch.drop(before)
    return wishes.limit(0) if admitted is None else admitted
