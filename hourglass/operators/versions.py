"""Reading values as they stood at a moment, from a log of writes.

Reads and writes are sorted together by key and time, and the last write is carried forward
to the reads after it. The sorted rows are cut into ranges, so a key with most of
the reads or writes is spread over many tasks, and no pairs are formed.

Where most keys keep the value they start with, ``read_state`` puts only the others in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.scan import prefix_max
from hourglass.sources.sinks import materialize


def read_as_of(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """``reads`` (key, at, ...) with ``value``, the last one that ``writes`` (key, at, value) gave the key before ``at``.

    A write whose ``at`` is null comes before all reads. Reads of a key without an earlier write,
    and of a null key, get null.
    """
    rest = [c for c in reads.columns if c not in ("key", "at")]
    mark = F.struct("key", "at", "value")
    rows = reads.select("key", "at", F.lit(0).alias("_side"), F.struct(F.lit(1).alias("_is"), *rest).alias("_read")).unionByName(
        writes.select("key", "at", F.lit(1).alias("_side"), mark.alias("_write")), allowMissingColumns=True)
    carried = prefix_max(rows, [F.col("key"), F.col("at"), F.col("_side")], "_write", "_last")
    return carried.filter("_read IS NOT NULL").select(
        "key", "at", *[F.col(f"_read.{c}").alias(c) for c in rest],
        F.when(F.col("_last.key") == F.col("key"), F.col("_last.value")).alias("value"))


def read_state(reads: DataFrame, stored: DataFrame, writes: DataFrame) -> DataFrame:
    """``read_as_of`` for keys that start with a ``stored`` (key, value) and are seldom written later.

    Reads take the stored value by a join, and that is final unless their key is written at some
    time. So the sort holds the reads of written keys alone. The joined reads are stored.
    """
    keys = stored.select("key", F.col("value").alias("_start"), F.lit(False).alias("_written")).unionByName(
        writes.select("key", F.lit(None).cast(stored.schema["value"].dataType).alias("_start"), F.lit(True).alias("_written")))
    keys = keys.groupBy("key").agg(F.max("_start").alias("_start"), F.max("_written").alias("_written"))
    known = materialize(reads.join(keys, "key", "left").withColumn("_written", F.coalesce("_written", F.lit(False))))
    # A struct tells a written null from a key that is not written yet.
    later = read_as_of(known.filter("_written"), writes.select("key", "at", F.struct("value").alias("value")))
    value = F.when(F.col("value").isNull(), F.col("_start")).otherwise(F.col("value.value"))
    return (known.filter("NOT _written").withColumnRenamed("_start", "value").drop("_written")
            .unionByName(later.withColumn("value", value).drop("_start", "_written")))
