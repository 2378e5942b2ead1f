"""Continuous lockout replay of the login attempt stream.

Same shape as the session command stream: attempts older than the horizon
(largest ``ts`` seen minus the allowed lateness) are settled and their effect
kept as per-account lock state (``failed_attempts``, ``is_locked``,
``last_failed_login``), seeded from the users table for accounts not seen
before; attempts inside the horizon stay pending and are replayed each
micro-batch with the batch fold, so late attempts correct later outcomes.
Lock state never expires. An attempt older than the horizon reopens its account:
all attempts on it are replayed from the stored state. Alerts are emitted once for
settled attempts that lock an account, and never withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions import columns as C
from hourglass.operators import login_replay
from hourglass.sources import Tables, files, schemas
from hourglass.streaming.session_stream import DEFAULT_LATENESS_MICROS, _versioned
from hourglass.streaming.state import BatchMeta, UpsertLog, batch_dirs, deliver_once, run_name

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("failed_attempts", T.IntegerType()), T.StructField("is_locked", T.BooleanType()),
    T.StructField("last_failed_login", T.TimestampType()),
])
ACCOUNT_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("failed_attempts", T.IntegerType()),
    T.StructField("is_locked", T.BooleanType()), T.StructField("last_failed_login", T.TimestampType()),
])
ALERTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()), T.StructField("failures_before", T.IntegerType()),
])


class LoginStream:
    def __init__(self, t: Tables, out: str, lateness_micros: int = DEFAULT_LATENESS_MICROS):
        self.t, self.out, self.lateness, self.spark = t, out, lateness_micros, t.spark
        self.outcomes = UpsertLog(self.spark, os.path.join(out, "outcomes"), ["seq"], OUTCOMES)
        self.accounts = UpsertLog(self.spark, os.path.join(out, "state", "accounts"), ["user_id"],
                                  ACCOUNT_STATE)
        self.pending_path = os.path.join(out, "state", "pending")
        self.received_path = os.path.join(out, "state", "received")
        self.alerts_path = os.path.join(out, "alerts")
        self.meta = BatchMeta(self.spark, os.path.join(out, "state", "meta"))

    def received(self, before: int) -> DataFrame:
        """Every attempt that earlier batches brought."""
        paths = [os.path.join(self.received_path, f"batch={b}")
                 for b in batch_dirs(self.spark, self.received_path, before)]
        if not paths:
            return self.spark.createDataFrame([], schemas.LOGIN_ATTEMPTS)
        return self.spark.read.schema(schemas.LOGIN_ATTEMPTS).parquet(*paths)

    def users_view(self, before: int, reopened: DataFrame) -> DataFrame:
        """Users with the settled lock state in place of the stored one, but for ``reopened`` addresses."""
        users = self.t.users
        again = users.join(reopened, users["email"] == reopened["key"], "left_semi").select("id")
        state = self.accounts.current(before).withColumnRenamed("user_id", "id").join(again, "id", "left_anti")
        lock_cols = ["failed_attempts", "is_locked", "last_failed_login"]
        merged = users.join(state.select("id", *[F.col(c).alias(f"_s_{c}") for c in lock_cols]),
                            "id", "left")
        has = F.col("_s_is_locked").isNotNull()
        return merged.select(*[F.when(has, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
                               if c in lock_cols else F.col(c) for c in users.columns])

    def step(self, new_rows: DataFrame, batch_id: int, final: bool = False) -> None:
        spark = self.spark
        prev_max = self.meta.latest(batch_id).get("max_ts_us")
        new = new_rows.select(*schemas.LOGIN_ATTEMPTS.fieldNames()).dropDuplicates(["seq"])
        if not final:
            path = os.path.join(self.received_path, f"batch={batch_id}")
            new.write.mode("overwrite").parquet(path)
            new = spark.read.schema(schemas.LOGIN_ATTEMPTS).parquet(path)
        reopened = new.limit(0).select(C.email_key("email").alias("key"))
        if prev_max is not None:
            on_time = C.micros("ts") >= F.lit(prev_max - self.lateness)
            late = new.filter(~on_time)
            new = new.filter(on_time)
            if not late.isEmpty():
                earlier = self.received(batch_id)
                # Repeats of settled attempts change nothing.
                late = late.join(earlier.select("seq"), "seq", "left_anti").select(*new.columns)
                reopened = late.select(C.email_key("email").alias("key")).distinct()
                known = earlier.join(reopened, C.email_key("email") == F.col("key"), "left_semi")
                new = new.unionByName(late).unionByName(known)
        work = os.path.join(self.out, "work", f"batch={batch_id}", "attempts")
        pending = _versioned(spark, self.pending_path, batch_id, schemas.LOGIN_ATTEMPTS)
        pending.unionByName(new).dropDuplicates(["seq"]).write.mode("overwrite").parquet(work)
        attempts = spark.read.schema(schemas.LOGIN_ATTEMPTS).parquet(work)

        decided_path = os.path.join(self.out, "work", f"batch={batch_id}", "decided")
        login_replay.replay(attempts, self.users_view(batch_id, reopened)).write.mode("overwrite").parquet(decided_path)
        decided = spark.read.parquet(decided_path)
        self.outcomes.write(decided, batch_id)

        seen = attempts.agg(F.max(C.micros("ts"))).first()[0]
        max_ts = max(v for v in (prev_max, seen) if v is not None) if (prev_max or seen) else None
        horizon = None if final or max_ts is None else max_ts - self.lateness
        old = (lambda c: F.lit(True)) if horizon is None else (lambda c: C.micros(c) < F.lit(horizon))

        settled = decided.filter(old("ts"))
        changed = (settled.filter(F.col("outcome").isin("wrong_password", "success"))
                   .groupBy("user_id")
                   .agg(F.max(F.struct("ts", "seq", "failed_attempts", "is_locked",
                                       "last_failed_login")).alias("l"))
                   .select("user_id", "l.failed_attempts", "l.is_locked", "l.last_failed_login"))
        self.accounts.write(changed, batch_id)
        (attempts.filter(~old("ts")).write.mode("overwrite")
         .parquet(os.path.join(self.pending_path, f"batch={batch_id}")))
        deliver_once(settled.filter(F.col("locked_now")).select(*ALERTS.fieldNames()), self.alerts_path,
                     run_name(batch_id, final), ["seq"])
        self.meta.write(batch_id, {"max_ts_us": max_ts})

    def handler(self, df: DataFrame, batch_id: int) -> None:
        self.step(df, batch_id)

    def finish(self, last_batch_id: int) -> None:
        empty = self.spark.createDataFrame([], schemas.LOGIN_ATTEMPTS)
        self.step(empty, last_batch_id + 1, final=True)

    def current_outcomes(self) -> DataFrame:
        return self.outcomes.current().select(*OUTCOMES.fieldNames())

    def alerts(self) -> DataFrame:
        if not files.is_dir(self.spark, self.alerts_path):
            return self.spark.createDataFrame([], ALERTS)
        return self.spark.read.schema(ALERTS).parquet(self.alerts_path).select(*ALERTS.fieldNames())
