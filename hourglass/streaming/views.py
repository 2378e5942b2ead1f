"""Keyed result tables kept current by micro-batches.

Each batch computes the table's new value, compares it with the value left by
earlier batches and writes only the rows that changed, plus a tombstone for
keys that disappeared. Reading takes the latest row per key and drops the
tombstones. Batches write under their own id, so a replayed batch overwrites
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.sources.sinks import materialize
from hourglass.streaming.state import UpsertLog


class KeyedView:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.keys = keys
        self.values = [f.name for f in schema.fields if f.name not in keys]
        full = T.StructType(schema.fields + [T.StructField("deleted", T.BooleanType())])
        self.log = UpsertLog(spark, path, keys, full)
        self.schema = schema

    def update(self, value: DataFrame, batch_id: int) -> None:
        before = self.current(before=batch_id)
        # Compared twice below, so it is computed once.
        value = materialize(value.select(*self.schema.fieldNames()))
        changed = value.exceptAll(before).withColumn("deleted", F.lit(False))
        keyed = value.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys])
        cond = [before[k].eqNullSafe(keyed[f"_k_{k}"]) for k in self.keys]
        gone = before.join(keyed, cond, "left_anti").withColumn("deleted", F.lit(True))
        self.log.write(changed.unionByName(gone), batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        rows = self.log.current(before)
        return rows.filter(~F.col("deleted")).select(*self.schema.fieldNames())
