"""Ordered per-key folds that stream through a task instead of holding a key in memory.

Rows are hash-partitioned by key and sorted by ``(key, order...)`` inside each
partition (the sort spills to disk as needed); ``mapInPandas`` then walks the
partition batch by batch and restarts the fold state whenever the key changes.
Memory is bounded by the Arrow batch size and the per-key state, never by the
number of rows a key has, unlike ``groupBy().applyInPandas`` which materialises
each group as one pandas frame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.runtime import ship_package


def sorted_fold(df: DataFrame, key: str, order: list[str],
                fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: T.StructType) -> DataFrame:
    """Run ``fn`` over each partition of ``df`` sorted by ``key`` then ``order``."""
    spark = df.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(parts, F.col(key)).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(fn, schema)
