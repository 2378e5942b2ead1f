"""Exact per-group quantiles without holding a group in one task.

Values are sorted by ``(group, value)`` with range partitioning and numbered
with a distributed prefix sum. A group's ``k``-th smallest value then sits at
the global position ``first(group) + k``, so each requested order statistic is
one equi-join on a unique position: no group is ever collected, however large.
Quantiles interpolate linearly at the 0-based rank ``p * (n - 1)``, computed in
decimal so that, for example, ``0.9 * 10`` is exactly 9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.scan import global_position


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> p in [0, 1])."""
    pos = global_position(df.select(group, value), [F.col(group).asc_nulls_first(),
                                                   F.col(value).asc()], "_pos")
    bounds = pos.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    targets = []
    for name, p in probs.items():
        rank = F.lit(str(p)).cast("decimal(20,10)") * (F.col("_n") - 1).cast("decimal(20,0)")
        lo, hi = F.floor(rank).cast("long"), F.ceil(rank).cast("long")
        targets.append(F.struct(F.lit(name).alias("q"), (F.col("_first") + lo).alias("lo"),
                                (F.col("_first") + hi).alias("hi"),
                                (rank - F.floor(rank)).cast("double").alias("frac")))
    wanted = bounds.select(group, F.explode(F.array(*targets)).alias("t")).select(group, "t.*")
    values = pos.select(F.col("_pos"), F.col(value).alias("_v"))
    joined = (wanted.join(values.withColumnRenamed("_pos", "lo").withColumnRenamed("_v", "v_lo"), "lo")
              .join(values.withColumnRenamed("_pos", "hi").withColumnRenamed("_v", "v_hi"), "hi"))
    interp = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    result = joined.groupBy(group).agg(
        *[F.first(F.when(F.col("q") == name, interp), ignorenulls=True).alias(name) for name in probs])
    return result
