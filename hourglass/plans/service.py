"""All write requests of the service, applied in one order to one shared database.

The jobs for single logs judge their requests against the stored tables. Here an earlier
patch of a role, an address or an account's activity decides later permissions, logins and
token issues, and new accounts can log in.

Only user requests change what other requests read, so they are settled first. They write
versions of three kinds of keys: the role of a user, the address of a user, and the holder
of an address. Each request is judged by the versions that it reads; as long as that changes
the writes, only the changed keys are read again. Reads only look back, so each round makes
a longer stretch of the log right for good. Then the other logs read the settled versions as
of their own time, and are decided by the rules of their jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators import login_replay, session_replay
from hourglass.operators.versions import read_as_of, read_state
from hourglass.plans import maintenance, tokens
from hourglass.plans.sessions import rebuild_sessions
from hourglass.sources import Tables, as_tables
from hourglass.sources.sinks import Scratch, materialize, output_dir, write_snapshot

# Requests of the same moment are applied in this order of their logs.
LOGS = ["user_requests", "project_requests", "token_requests", "login_attempts", "session_commands"]
# What a user request reads: its actor's role, its target's address, and the holder of the address that it gives.
READ = ["role", "address", "holder"]
# Where user ids and project ids occur.
USER_IDS = {"users": ["id"], "work_sessions": ["user_id"], "reset_tokens": ["user_id"], "user_requests": ["actor_id", "user_id"],
            "project_requests": ["actor_id"], "token_requests": ["actor_id"], "session_commands": ["actor_id", "owner_id"]}
PROJECT_IDS = {"projects": ["id"], "work_sessions": ["project_id"], "project_requests": ["project_id"],
               "session_commands": ["project_id"]}


def moment(log: str) -> Column:
    """The place of a request in the common order."""
    return F.struct("ts", F.lit(LOGS.index(log)).alias("log"), "seq")


# Keys begin with what tells them apart, which sorts them faster.
def role_of(user) -> Column:
    return F.concat(C.col(user).cast("string"), F.lit(" role"))


def address_of(user) -> Column:
    return F.concat(C.col(user).cast("string"), F.lit(" address"))


def holder_of(email) -> Column:
    return F.concat(C.col(email), F.lit(" holder"))


def new_ids(t: Tables, places: dict[str, list[str]], requests: DataFrame) -> Column:
    """An id for each of ``requests``, larger than all those in ``places``."""
    largest = [t.raw(name).agg(F.max(F.greatest(*columns, F.lit(0)))).scalar() for name, columns in places.items()]
    return F.greatest(*largest) + F.col("seq") - requests.agg(F.min("seq")).scalar() + 1


def stored_versions(users: DataFrame) -> DataFrame:
    """The ``key, value`` pairs that the stored users start with."""
    user = F.col("id").cast("string")
    pairs = F.array(*[F.struct(key.alias("key"), value.alias("value")) for key, value in (
        (role_of("id"), F.col("role")), (address_of("id"), F.col("email")), (holder_of("email"), user))])
    return users.select(F.explode(pairs).alias("w")).select("w.key", "w.value")


def user_requests(t: Tables) -> DataFrame:
    """Registrations and patches in one form, with what their own values say about them."""
    joined = maintenance.registrations(t)
    joined = joined.select(
        "seq", "ts", F.lit("register").alias("op"), new_ids(t, USER_IDS, joined).alias("target"), F.col("name").alias("name_c"),
        F.col("stored_email").alias("email_c"), F.col("_static").alias("_field_reason"))
    patches = maintenance.user_patch_requests(t).withColumn("op", F.lit("patch"))
    return patches.unionByName(joined, allowMissingColumns=True).withColumn("at", moment("user_requests"))


def judge(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` with their ``reason`` and what they write, after ``answers`` replaced some of the values they read.

    ``changed`` lists the keys to which a request writes otherwise than before.
    """
    read = answers.groupBy("seq").agg(*[F.max(F.when(F.col("what") == what, F.struct("value"))).alias(f"_{what}") for what in READ])
    rows = requests.join(read, "seq", "left").withColumns(
        {what: F.when(F.col(f"_{what}").isNull(), F.col(what)).otherwise(F.col(f"_{what}.value")) for what in READ})
    taken = F.coalesce(F.col("holder") != F.col("target").cast("string"), F.lit(False))
    patched = maintenance.patch_reason(F.coalesce(F.col("role") == "admin", F.lit(False)), taken)
    registered = F.coalesce("_field_reason", F.when(taken, "email_taken"))
    rows = rows.withColumn("reason", F.when(F.col("op") == "register", registered).otherwise(patched)).withColumn("_now", written_by_request())
    differing = F.array_union(F.array_except("_now", "writes"), F.array_except("writes", "_now"))
    return rows.withColumn("changed", differing["key"]).withColumn("writes", F.col("_now")).drop("_now", *[f"_{what}" for what in READ])


def written_by_request() -> Column:
    """What an accepted request writes: a given role, a given address, its holder, and that the old address is free."""
    user = F.col("target").cast("string")
    accepted = F.col("reason").isNull()
    given = accepted & F.col("email_c").isNotNull()
    left = given & F.col("address").isNotNull() & (F.col("address") != F.col("email_c"))
    return F.array_compact(F.array(*[F.when(when, F.struct(key.alias("key"), value.alias("value"))) for when, key, value in (
        (accepted & F.col("role_c").isNotNull(), role_of("target"), F.col("role_c")), (given, address_of("target"), F.col("email_c")),
        (given, holder_of("email_c"), user), (left, holder_of("address"), F.lit(None).cast("string")))]))


def versions_written(judged: DataFrame) -> DataFrame:
    return judged.select("at", F.explode("writes").alias("w")).select("w.key", "at", "w.value")


def settle_users(t: Tables) -> tuple[DataFrame, DataFrame]:
    """All user requests with their ``reason`` and ``writes``, and the versions that they start from."""
    scratch = Scratch()
    requests = materialize(user_requests(t))
    stored = materialize(stored_versions(t.users))
    wanted = F.array(*[F.struct(F.lit(what).alias("what"), key.alias("key")) for what, key in zip(
        READ, (role_of("actor_id"), address_of("target"), holder_of("email_c")))])
    reads = requests.select("at", "seq", F.explode(wanted).alias("r")).select("r.key", "at", "seq", "r.what").filter(F.col("key").isNotNull())
    answers = reads.join(stored.groupBy("key").agg(F.max("value").alias("value")), "key", "left")
    judged = requests.withColumns({what: F.lit(None).cast("string") for what in READ}).withColumn(
        "writes", F.array().cast("array<struct<key:string,value:string>>"))
    while True:
        before, judged = judged, scratch.store(judge(judged, answers))
        changed = scratch.store(judged.select(F.explode("changed").alias("key")).distinct())
        if changed.isEmpty():
            return judged, stored
        start = stored.select("key", F.lit(None).cast(requests.schema["at"].dataType).alias("at"), "value")
        answers = read_as_of(reads.join(changed, "key", "left_semi"),
                             start.unionByName(versions_written(judged)).join(changed, "key", "left_semi"))
        scratch.drop(before, changed)


def with_versions(requests: DataFrame, log: str, name: str, key: Column, stored: DataFrame, written: DataFrame) -> DataFrame:
    """``requests`` of a log with the value that ``key`` has at the time of each, as ``name``."""
    reads = requests.withColumns({"key": key, "at": moment(log)}).drop("seq", "ts")
    kind = F.col("key").endswith(f" {name}")
    read = read_state(reads, stored.filter(kind), written.filter(kind))
    return read.select("at.seq", "at.ts", *[c for c in requests.columns if c not in ("seq", "ts")], F.col("value").alias(name))


def apply_project_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Outcomes of all project requests, which bring the ``role`` of their actor, and the projects after them."""
    creations = maintenance.project_creations(t)
    created = materialize(creations.select(
        "seq", "ts", new_ids(t, PROJECT_IDS, creations).alias("id"), "name_c", "status_id",
        maintenance.creation_reason(F.col("role")).alias("reason")))
    patched = materialize(maintenance.project_patch_requests(t).select(
        "seq", "ts", F.col("project_id").alias("id"), "name_c", "status_id", maintenance.project_patch_reason(F.col("role")).alias("reason")))
    last = patched.filter("reason IS NULL").groupBy("id").agg(*[last_given(c) for c in ("name_c", "status_id")])
    projects = t.projects.join(last.withColumnRenamed("status_id", "_status"), "id", "left").select(
        "id", F.coalesce("name_c", "name").alias("name"), F.coalesce("_status", "status_id").alias("status_id"), "created_at")
    projects = projects.unionByName(created.filter("reason IS NULL").select(
        "id", F.col("name_c").alias("name"), "status_id", F.col("ts").alias("created_at")))
    return created.unionByName(patched).select("seq", "ts", "reason"), projects


def last_given(column: str) -> Column:
    """The value of ``column`` in the last row that has one, in order of time."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("ts", "seq", column)))[column].alias(column)


def apply_token_requests(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of all token requests, the ledger after them, and ``id, ts`` of the users of accepted redemptions.

    Requests bring the ``role`` of their actor and the ``holder`` of their address.
    A token that is issued later is unknown to a redemption, as the ledger has no such entry yet.
    """
    issues = t.token_requests.filter("op = 'issue'").withColumn("_key", C.email_key("email"))
    base = t.reset_tokens.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    issues = materialize(issues.select(
        "seq", "ts", (base + F.col("seq") - issues.agg(F.min("seq")).scalar() + 1).alias("id"), F.col("holder").alias("user_id"),
        tokens.digest("token").alias("token_hash"), (F.col("ts") + tokens.token_lifetime()).alias("expires_at"),
        F.lit(False).alias("is_used"), tokens.issue_reason(F.col("role"), F.col("holder")).alias("reason")))
    issued = issues.filter("reason IS NULL").withColumn("at", moment("token_requests"))
    entry = F.struct("expires_at", "id", "user_id", "is_used").alias("value")
    stored = t.reset_tokens.groupBy(F.col("token_hash").alias("key")).agg(F.max(entry).alias("value")).select(
        "key", F.lit(None).cast(issued.schema["at"].dataType).alias("at"), "value")
    redeemed = t.token_requests.filter("op = 'redeem'").select(tokens.digest("token").alias("key"), moment("token_requests").alias("at"))
    redeemed = materialize(read_as_of(redeemed, stored.unionByName(issued.select(F.col("token_hash").alias("key"), "at", entry)))
                           .select("at.seq", "at.ts", "value.*"))
    early = F.col("ts") < F.col("expires_at") - tokens.token_lifetime()
    late = F.col("ts") >= F.col("expires_at")
    first = redeemed.filter(~F.col("is_used") & ~early & ~late).groupBy("id").agg(F.min(F.struct("ts", "seq")).alias("first"))
    reason = (F.when(F.col("id").isNull(), "unknown_token")
              .when(F.col("is_used") | (F.struct("ts", "seq") > F.col("first")), "used")
              .when(early, "not_issued").when(late, "expired"))
    redeemed = materialize(redeemed.join(first, "id", "left").withColumn("reason", reason))
    used = redeemed.filter("reason IS NULL").select("id", F.lit(True).alias("_used"))
    ledger = t.reset_tokens.unionByName(issued.select(*t.reset_tokens.columns)).join(used, "id", "left")
    ledger = ledger.withColumn("is_used", F.col("is_used") | F.coalesce("_used", F.lit(False))).select(*t.reset_tokens.columns)
    outcomes = issues.select("seq", "ts", "reason").unionByName(redeemed.select("seq", "ts", "reason"))
    return outcomes, ledger, redeemed.filter("reason IS NULL").select(F.col("user_id").alias("id"), "ts")


def apply_logins(attempts: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every login attempt with its outcome and the lock state it leaves.

    ``attempts`` bring the ``holder`` of their address; ``users`` holds new accounts too.
    """
    activity = (requests.filter("reason IS NULL AND op = 'patch' AND is_active IS NOT NULL")
                .select(F.col("target").alias("key"), "at", F.col("is_active").alias("value")))
    state = users.select(F.col("id").alias("key"), F.col("is_locked").alias("stored_locked"),
                         F.col("failed_attempts").alias("stored_failed"), F.col("last_failed_login").alias("stored_last"))
    reads = attempts.select(F.col("holder").cast("long").alias("key"), moment("login_attempts").alias("at"), "password_ok").join(state, "key", "left")
    resolved = read_state(reads, users.select(F.col("id").alias("key"), F.col("is_active").alias("value")), activity).select(
        "at.seq", "at.ts", F.col("key").alias("user_id"), "password_ok", "stored_locked", "stored_failed", "stored_last",
        F.when(F.col("key").isNull(), "unknown").when(~F.coalesce("value", F.lit(False)), "inactive").alias("static_outcome"))
    return materialize(login_replay.decide(resolved))


def replay_all_requests(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply user, project, token, login and session requests in one order of time to one shared database.

    Returns one row for each request with its log and why it was rejected, if it was. Writes
    the outcomes, the rejected requests, and the users, projects, sessions and reset tokens as
    they stand after the last request under ``out_dir``.
    """
    t = as_tables(spark, source)
    out = output_dir(spark, out_dir, "replay_all_requests")
    requests, stored = settle_users(t)
    accepted = requests.filter("reason IS NULL")
    joined = accepted.filter("op = 'register'").select(
        F.col("target").alias("user_id"), F.col("name_c").alias("name"), F.col("email_c").alias("stored_email"), "ts")
    users = materialize(t.users.unionByName(maintenance.new_accounts(joined)))
    versions = stored, versions_written(requests)
    typed = F.when(C.email_key("email") != "", holder_of(C.email_key("email")))

    by_role = {name: with_versions(t.log(name), name, "role", role_of("actor_id"), *versions)
               for name in ("project_requests", "token_requests", "session_commands")}
    known = t.with_frames(project_requests=by_role["project_requests"], token_requests=with_versions(
        by_role["token_requests"], "token_requests", "holder", typed, *versions).withColumn("holder", F.col("holder").cast("long")))
    project_outcomes, projects = apply_project_requests(known)
    token_outcomes, ledger, redeemers = apply_token_requests(known)
    logins = apply_logins(with_versions(t.login_attempts, "login_attempts", "holder", typed, *versions), users, requests)
    commands = by_role["session_commands"].withColumnRenamed("role", "actor_role")
    decided = materialize(session_replay.replay(commands, t.work_sessions, t.users, t.projects))

    outcomes = {"user_requests": requests, "project_requests": project_outcomes, "token_requests": token_outcomes,
                "login_attempts": logins.withColumn("reason", F.when(F.col("outcome") != "success", F.col("outcome"))),
                "session_commands": decided}
    path = os.path.join(out, "outcomes")
    for name, rows in outcomes.items():
        rows.select(F.lit(name).alias("log_name"), "seq", "ts", F.col("reason").isNull().alias("accepted"), "reason").write.mode("append").parquet(path)
    written = spark.read.parquet(path)
    written.filter(~F.col("accepted")).write.parquet(os.path.join(out, "rejected"))
    write_snapshot(final_users(users, accepted, logins, redeemers), os.path.join(out, "users"))
    write_snapshot(projects, os.path.join(out, "projects"))
    write_snapshot(ledger, os.path.join(out, "reset_tokens"))
    sessions = rebuild_sessions(decided, commands, t.work_sessions)
    write_snapshot(sessions.withColumn("start_date", C.utc_day("start_at")), os.path.join(out, "work_sessions"), ["start_date"])
    return written


def final_users(users: DataFrame, accepted: DataFrame, logins: DataFrame, redeemers: DataFrame) -> DataFrame:
    """``users`` with their last patched values, the lock state of their last login, and the time of their last change."""
    patches = accepted.filter("op = 'patch'").select("seq", "ts", F.col("target").alias("id"), "name_c", "email_c", "role_c",
                                                     F.col("is_active").alias("active_c"))
    patched = patches.groupBy("id").agg(*[last_given(c) for c in ("name_c", "email_c", "role_c", "active_c")])
    changed = patches.select("id", "ts").unionByName(redeemers).groupBy("id").agg(F.max("ts").alias("changed_at"))
    # Refused attempts leave the state as it is.
    state = F.struct("ts", "seq", "is_locked", "last_failed_login", "failed_attempts")
    locks = (logins.filter(F.col("outcome").isin("success", "wrong_password")).groupBy(F.col("user_id").alias("id"))
             .agg(F.max(state).alias("lock")))
    rows = users.join(patched, "id", "left").join(changed, "id", "left").join(locks, "id", "left")
    kept = {"name": "name_c", "email": "email_c", "role": "role_c", "is_active": "active_c", "updated_at": "changed_at"}
    new = {column: F.coalesce(given, column) for column, given in kept.items()}
    for column in ("is_locked", "last_failed_login", "failed_attempts"):
        new[column] = F.when(F.col("lock").isNull(), F.col(column)).otherwise(F.col(f"lock.{column}"))
    return rows.withColumns(new).select(*users.columns)
