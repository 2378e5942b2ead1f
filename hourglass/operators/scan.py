"""Ordered scans over the whole table without grouping a key into one task.

Per-key windows (``Window.partitionBy(key)``) put every row of a key into one
task, so a key holding a third of the rows would hold a third of the work. The
scans here instead sort the whole table by ``(key, ...)`` with range
partitioning, which cuts a hot key across many partitions, compute the scan
inside each partition, and carry the partition totals forward through a tiny
table of per-partition sums.

The sorted rows are stored once, each with the number of the partition it was
sorted into. Range partitioning samples its bounds anew whenever a sort is
planned again, so totals and rows taken from two sorts would disagree about
which rows a partition holds; both are read from the stored copy instead.

* ``prefix_sum`` - running sum in a total order. When the values of each key
  sum to zero (interval open/close events), the global running sum equals the
  per-key running sum, so it serves for interval sweeps too.
* ``number_rows`` (in ``paging``) is the special case of summing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.sources.sinks import materialize


def stored_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted once and stored, with its partition (``_part``) and place in it (``_mid``)."""
    return materialize(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ))


def prefix_sum(df: DataFrame, order: list[Column], value: str, name: str,
               inclusive: bool = True) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to this one in ``order``.

    ``order`` must be a total order (add a unique tie-breaker). With
    ``inclusive=False`` the row's own value is left out.
    """
    return prefix_sums(df, order, {name: value}, inclusive)


def prefix_sums(df: DataFrame, order: list[Column], sums: dict[str, str],
                inclusive: bool = True, totals: dict[str, str] | None = None) -> DataFrame:
    """Several running sums (output name -> value column) in one sorted pass.

    ``totals`` (output name -> a name in ``sums``) also attaches the grand total
    of that sum to every row, read off the same per-partition table.
    """
    tagged = stored_in_order(df, order)
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    names = list(sums)
    totals_wanted = totals
    local = tagged.select(
        "*", *[F.coalesce(F.sum(sums[n]).over(within), F.lit(0)).alias(f"_local_{n}") for n in names])
    totals = tagged.groupBy("_part").agg(*[F.sum(sums[n]).alias(f"_total_{n}") for n in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_total_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in names],
        *[F.sum(f"_total_{sums_name}").over(everything).alias(out)
          for out, sums_name in (totals_wanted or {}).items()])
    # One row per partition: the broadcast is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_part")
    for n in names:
        out = out.withColumn(n, F.col(f"_offset_{n}") + F.col(f"_local_{n}"))
    return out.drop("_part", "_mid", *[f"_local_{n}" for n in names], *[f"_offset_{n}" for n in names])


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    total: str | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed as a distributed prefix sum.

    With ``total``, the number of rows is attached too, without a second pass.
    """
    out = prefix_sums(df.withColumn("_one", F.lit(1).cast("long")), order, {name: "_one"},
                      totals={total: name} if total else None).drop("_one")
    out = out.withColumn(name, F.col(name).cast("long"))
    return out.withColumn(total, F.col(total).cast("long")) if total else out


def prefix_max(df: DataFrame, order: list[Column], value: str, name: str,
               inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` in ``order``, carried across partitions like ``prefix_sums``."""
    tagged = stored_in_order(df, order)
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = tagged.withColumn("_local", F.max(value).over(within))
    totals = tagged.groupBy("_part").agg(F.max(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.max("_total").over(before).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.greatest("_offset", "_local")).drop("_part", "_mid", "_local", "_offset")
