"""Password-reset tokens: the ledger of issued tokens and the redemptions matched against it.

Issues are validated with joins. A redemption is decided per token digest: the
first redemption inside the token's lifetime ``[issued, expires)`` uses it,
every later one finds it used, and earlier ones fail on time. That is a minimum
per digest (partially aggregated), not a sequential fold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.scan import global_position
from hourglass.operators.versions import read_as_of
from hourglass.plans.common import DEFAULT_AS_OF
from hourglass.sources import Tables, as_tables
from hourglass.sources.sinks import output_dir, write_snapshot

def token_lifetime():
    """A token works for 10 minutes after its issue."""
    return F.expr("INTERVAL 10 MINUTES")

def digest(token) -> F.Column:
    """SHA-256 of the token text (UTF-8) as 32 bytes."""
    return F.unhex(F.sha2(C.col(token), 256))

def issue_reason(role: F.Column, target: F.Column) -> F.Column:
    """Why no token is issued to the ``target`` found for ``_key`` by an actor of this role; null if one is."""
    return (F.when(role.isNull() | (role != "admin"), "forbidden")
            .when(F.col("_key").isNull() | (F.col("_key") == ""), "email_required")
            .when(~C.is_valid_email("email"), "invalid_email")
            .when(target.isNull(), "unknown_user"))

def issue_outcomes(t: Tables) -> DataFrame:
    r = t.token_requests.filter(F.col("op") == "issue").withColumn("_key", C.email_key("email"))
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"))
    targets = t.users.select(F.col("email").alias("_key"), F.col("id").alias("_target"))
    r = r.join(actors, "actor_id", "left").join(targets, "_key", "left")
    reason = issue_reason(F.col("_role"), F.col("_target"))
    ok = reason.isNull()
    return r.select(
        "seq", "ts", ok.alias("accepted"), reason.alias("reason"),
        F.when(ok, F.col("_target")).alias("user_id"),
        F.when(ok, digest("token")).alias("token_hash"),
        F.when(ok, F.col("ts") + token_lifetime()).alias("expires_at"),
        F.when(ok, F.lit(False)).alias("is_used"))

def record_reset_tokens(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Ledger entries from the log of admin token issues, appended to the ledger under ``out_dir``."""
    t = as_tables(spark, source)
    o = issue_outcomes(t)
    out = output_dir(spark, out_dir, "record_reset_tokens")
    path = os.path.join(out, "outcomes")
    o.write.parquet(path)
    written = spark.read.parquet(path)
    write_snapshot(extended_ledger(t, written), os.path.join(out, "reset_tokens"))
    return written.select("seq", "accepted", "reason", "user_id", "token_hash", "expires_at",
                          "is_used")

def extended_ledger(t: Tables, issues: DataFrame) -> DataFrame:
    """The stored ledger with every accepted issue appended under a new id, in order of time."""
    base = t.reset_tokens.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = global_position(issues.filter("accepted"), [F.col("ts"), F.col("seq")], "_rank")
    return t.reset_tokens.unionByName(added.select(
        (base + F.col("_rank")).cast("long").alias("id"), "user_id", "token_hash", "expires_at", "is_used"))

def ledger(t: Tables) -> DataFrame:
    """Stored entries (issued 10 minutes before expiry) and entries issued in the log."""
    stored = t.reset_tokens.select(
        "token_hash", "user_id", "expires_at", "is_used",
        (F.col("expires_at") - token_lifetime()).alias("issued_at"), F.lit(False).alias("from_log"),
        F.col("id").alias("ledger_id"), F.lit(None).cast("long").alias("issue_seq"))
    issued = issue_outcomes(t).filter("accepted").select(
        "token_hash", "user_id", "expires_at", "is_used", F.col("ts").alias("issued_at"),
        F.lit(True).alias("from_log"), F.lit(None).cast("long").alias("ledger_id"),
        F.col("seq").alias("issue_seq"))
    entries = stored.unionByName(issued)
    # A digest names one entry; if it was issued more than once, the latest issue counts.
    return (entries.groupBy("token_hash")
            .agg(F.max(F.struct("issued_at", "from_log", "user_id", "expires_at", "is_used",
                                "ledger_id", "issue_seq")).alias("e"))
            .select("token_hash", "e.*"))

def redemption_outcomes(t: Tables, until=None) -> DataFrame:
    """Every redemption decided against the ledger; ``until`` ignores later redemptions."""
    r = t.token_requests.filter(F.col("op") == "redeem")
    if until is not None:
        r = r.filter(F.col("ts") <= C.ts_lit(until))
    r = r.select("seq", "ts", digest("token").alias("token_hash"))
    led = ledger(t)
    j = r.join(led, "token_hash", "left")
    in_time = (F.col("ts") >= F.col("issued_at")) & (F.col("ts") < F.col("expires_at"))
    first = (j.filter(F.col("issued_at").isNotNull() & ~F.col("is_used") & in_time)
             .groupBy("token_hash").agg(F.min(F.struct("ts", "seq")).alias("_first")))
    j = j.join(first, "token_hash", "left")
    at = F.struct("ts", "seq")
    reason = (F.when(F.col("issued_at").isNull(), "unknown_token")
              .when(F.col("is_used"), "used")
              .when(F.col("_first").isNotNull() & (at > F.col("_first")), "used")
              .when(F.col("ts") < F.col("issued_at"), "not_issued")
              .when(F.col("ts") >= F.col("expires_at"), "expired"))
    return j.select("seq", "ts", reason.isNull().alias("accepted"), reason.alias("reason"),
                    "user_id", "token_hash", "issued_at", "from_log", "ledger_id", "issue_seq")

def redeem_reset_tokens(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Match redemptions to the ledger: a token works once, after issue and strictly before expiry.

    Writes the ledger with ``is_used`` updated and the users with ``updated_at``
    advanced to their last accepted redemption.
    """
    t = as_tables(spark, source)
    out = output_dir(spark, out_dir, "redeem_reset_tokens")
    path = os.path.join(out, "outcomes")
    redemption_outcomes(t).write.parquet(path)
    o = spark.read.parquet(path)
    # The entry that was redeemed is named by its digest and its expiry.
    used = o.filter("accepted").select(
        "token_hash", (F.col("issued_at") + token_lifetime()).alias("expires_at"), F.lit(True).alias("_used")).distinct()
    led = (extended_ledger(t, issue_outcomes(t)).join(used, ["token_hash", "expires_at"], "left")
           .withColumn("is_used", F.col("is_used") | F.coalesce("_used", F.lit(False)))
           .select(*t.reset_tokens.columns))
    write_snapshot(led, os.path.join(out, "reset_tokens"))
    last = (o.filter("accepted").groupBy("user_id")
            .agg(F.max(F.struct("ts", "seq")).alias("l"))
            .select(F.col("user_id").alias("id"), F.col("l.ts").alias("_ts")))
    users = t.users
    write_snapshot(users.join(last, "id", "left")
                   .withColumn("updated_at", F.coalesce("_ts", "updated_at"))
                   .select(*users.columns), os.path.join(out, "users"))
    return o.select("seq", "ts", "accepted", "reason",
                    F.when(F.col("reason") == "unknown_token", F.lit(None).cast("long"))
                    .otherwise(F.col("user_id")).alias("user_id"))

def rebuild_reset_tokens(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """The ledger after all logged issues and redemptions, written in the form of ``reset_tokens``.

    An entry is used if its token was presented while it was valid. For that, each entry looks up the
    last time before its expiry at which its digest was presented, so neither a token presented
    very often nor entries with equal digests form pairs. No entry is merged or dropped. The
    new ledger is a snapshot of its own: readers keep the previous one until it is complete.
    """
    t = as_tables(spark, source)
    base = t.reset_tokens.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    issued = issue_outcomes(t).filter("accepted")
    added = issued.withColumn("id", base + F.col("seq") - issued.agg(F.min("seq")).scalar() + 1)
    entries = t.reset_tokens.unionByName(added.select(*t.reset_tokens.columns))
    presented = t.token_requests.filter("op = 'redeem'").select(digest("token").alias("key"), F.col("ts").alias("at"), F.col("ts").alias("value"))
    asked = entries.select(F.col("token_hash").alias("key"), F.col("expires_at").alias("at"), "id", "user_id", "is_used")
    rows = read_as_of(asked, presented).select(
        "id", "user_id", F.col("key").alias("token_hash"), F.col("at").alias("expires_at"),
        (F.col("is_used") | F.coalesce(F.col("value") >= F.col("at") - token_lifetime(), F.lit(False))).alias("is_used"))
    path = write_snapshot(rows, os.path.join(output_dir(spark, out_dir, "rebuild_reset_tokens"), "reset_tokens"))
    return spark.read.parquet(path)

def outstanding_tokens(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ledger entries still usable at ``as_of`` after every redemption up to it."""
    t = as_tables(spark, source)
    used = (redemption_outcomes(t, until=as_of).filter("accepted")
            .select("token_hash", F.lit(True).alias("_used")))
    now = C.ts_lit(as_of)
    return (ledger(t).join(used, "token_hash", "left")
            .filter(~F.col("is_used") & F.col("_used").isNull()
                    & (F.col("issued_at") <= now) & (now < F.col("expires_at")))
            .select("token_hash", "user_id", "expires_at"))

def token_issue_volume(spark: SparkSession, source) -> DataFrame:
    """Issue requests per UTC day, outcome and target user."""
    t = as_tables(spark, source)
    o = issue_outcomes(t)
    return (o.groupBy(C.utc_day("ts").alias("day"),
                      F.coalesce("reason", F.lit("accepted")).alias("outcome"), "user_id")
            .agg(F.count(F.lit(1)).alias("requests")))

def token_redemption_latency(spark: SparkSession, source) -> DataFrame:
    """Time from issue to use for every accepted redemption."""
    t = as_tables(spark, source)
    o = redemption_outcomes(t).filter("accepted")
    return o.select("seq", "user_id", "issued_at",
                    (C.micros("ts") - C.micros("issued_at")).alias("latency_micros"), "from_log")
