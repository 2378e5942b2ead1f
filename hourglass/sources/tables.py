"""Typed loading of the time-tracking tables.

``Tables`` is a lazy bundle: each table is read from ``<source>/<name>.parquet``
with its explicit schema the first time a job asks for it, or taken from
DataFrames handed in directly (tests, derived stand-ins, replayed snapshots).

Loading rules:

* ``users`` loses ``password_hash``; lockout columns that an older source lacks
  get their defaults (unlocked, 0 failures, no last failure).
* Request logs may carry repeated deliveries of a ``seq`` (exact copies);
  ``log(name)`` returns one row per ``seq``.
* All times are instants; the session time zone is pinned to UTC so that day,
  week and month boundaries are UTC boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.sources import schemas
from hourglass.sources.files import exists as file_exists


def pin_utc(spark: SparkSession) -> None:
    """Make every day, week and month boundary a UTC boundary."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _path(spark: SparkSession, source: str, name: str) -> str:
    file = os.path.join(source, f"{name}.parquet")
    return file if file_exists(spark, file) else os.path.join(source, name)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table by name and cast every declared column to its type.

    Columns the file lacks are returned as typed nulls so callers can fill
    defaults; columns the schema does not name are not read (pruned at scan).
    """
    raw = spark.read.parquet(path)
    present = {f.name.lower(): f.name for f in raw.schema.fields}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        cols.append((F.col(name) if name else F.lit(None)).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _finish_users(raw: DataFrame) -> DataFrame:
    out = raw.drop("password_hash")
    return out.select(
        *[c for c in out.columns if c not in schemas.LOCKOUT_DEFAULTS],
        F.coalesce("is_locked", F.lit(False)).alias("is_locked"),
        F.col("last_failed_login"),
        F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
    ).select(*schemas.USERS.fieldNames())


class Tables:
    """Lazy, typed access to the state tables and request logs of one source."""

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames = dict(frames or {})
        pin_utc(spark)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, cast to its declared schema (logs keep repeats)."""
        if name in self._frames:
            return self._frames[name]
        if self.source is None:
            raise KeyError(f"table {name!r} was not given and no source path is set")
        df = read_with_schema(self.spark, _path(self.spark, self.source, name), schemas.ALL[name])
        if name == "users":
            df = _finish_users(df)
        self._frames[name] = df
        return df

    def table(self, name: str) -> DataFrame:
        return self.raw(name)

    def log(self, name: str) -> DataFrame:
        """A request log with one row per ``seq``.

        Rows sharing a ``seq`` are exact copies (a promise of the logs), so a
        plain ``distinct`` removes them; it is hash-aggregated map-side, unlike
        ``dropDuplicates`` on one column, which sorts to keep a first row.
        """
        return self.raw(name).distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in schemas.LOGS:
            return self.log(name)
        if name in schemas.ALL or name in self._frames:
            return self.raw(name)
        raise AttributeError(name)


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an existing ``Tables`` bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
