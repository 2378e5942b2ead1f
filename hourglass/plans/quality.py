"""Data quality and table maintenance: loading, integrity checks, de-duplication, deletes.

All checks are set operations (aggregations and anti-joins) over whole tables,
so they cost one or two shuffles each and never gather a table in one place.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.scan import prefix_max, prefix_sums
from hourglass.sources import as_tables, schemas
from hourglass.sources.sinks import output_dir, write_snapshot


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def load_tables(spark: SparkSession, source) -> DataFrame:
    """Load the five state tables with their declared schemas and report rows and columns read."""
    t = as_tables(spark, source)
    return _union([
        t.table(name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows",
                F.lit(len(t.table(name).columns)).cast("int").alias("columns"))
        for name in schemas.STATE_TABLES
    ])


def _repeated(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Values of ``column`` held by more than one row, flagged ``flag``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .select(column, F.lit(True).alias(flag)))


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(F.col("id").alias(column), F.lit(True).alias(flag)).distinct()


def _violations(table: str, rows: DataFrame, checks: dict) -> DataFrame:
    """One pass over ``rows``: one output row per (row, broken check)."""
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (rows.select(F.lit(table).alias("table_name"), F.explode(broken).alias("constraint_name"),
                        F.col("id").cast("long").alias("row_id"))
            .filter(F.col("constraint_name").isNotNull()))


def check_constraints(spark: SparkSession, source) -> DataFrame:
    """Every row breaking a key, uniqueness, reference, not-null, length, check or one-open-session rule.

    Each table is read once for its row checks; keys that must be unique and
    the users with several open sessions are found by one aggregation each and
    joined back as flags, references by joins to the parent keys.
    """
    t = as_tables(spark, source)
    users, projects, statuses = t.users, t.projects, t.statuses
    sessions, tokens = t.work_sessions, t.reset_tokens
    c = F.col

    u = (users.join(_repeated(users, "id", "_dup"), "id", "left")
         .join(_repeated(users, "email", "_dup_email"), "email", "left"))
    out = [_violations("users", u, {
        "pk": c("id").isNull() | c("_dup"),
        "not_null": (c("name").isNull() | c("email").isNull() | c("role").isNull()
                     | c("is_locked").isNull() | c("failed_attempts").isNull()),
        "unique_email": c("_dup_email"),
        "name_length": F.length("name") > 50,
        "email_length": F.length("email") > 255,
        "failed_attempts_non_negative": c("failed_attempts") < 0,
    })]

    st = (statuses.join(_repeated(statuses, "id", "_dup"), "id", "left")
          .join(_repeated(statuses, "name", "_dup_name"), "name", "left"))
    out.append(_violations("statuses", st, {
        "pk": c("id").isNull() | c("_dup"), "not_null": c("name").isNull(),
        "unique_status_name": c("_dup_name")}))

    p = (projects.join(_repeated(projects, "id", "_dup"), "id", "left")
         .join(_known(statuses, "status_id", "_status_ok"), "status_id", "left"))
    out.append(_violations("projects", p, {
        "pk": c("id").isNull() | c("_dup"), "not_null": c("status_id").isNull(),
        "name_length": F.length("name") > 255,
        "fk_status": c("status_id").isNotNull() & c("_status_ok").isNull()}))

    open_multi = (sessions.filter(c("end_at").isNull()).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("_n")).filter(c("_n") > 1)
                  .select("user_id", F.lit(True).alias("_multi")))
    w = (sessions.join(_repeated(sessions, "id", "_dup"), "id", "left")
         .join(_known(users, "user_id", "_user_ok"), "user_id", "left")
         .join(_known(projects, "project_id", "_project_ok"), "project_id", "left")
         .join(open_multi, "user_id", "left"))
    out.append(_violations("work_sessions", w, {
        "pk": c("id").isNull() | c("_dup"),
        "not_null": c("user_id").isNull() | c("start_at").isNull(),
        "fk_user": c("user_id").isNotNull() & c("_user_ok").isNull(),
        "fk_project": c("project_id").isNotNull() & c("_project_ok").isNull(),
        "one_open_session": c("end_at").isNull() & c("_multi")}))

    r = (tokens.join(_repeated(tokens, "id", "_dup"), "id", "left")
         .join(_repeated(tokens, "token_hash", "_dup_hash"), "token_hash", "left")
         .join(_known(users, "user_id", "_user_ok"), "user_id", "left"))
    out.append(_violations("reset_tokens", r, {
        "pk": c("id").isNull() | c("_dup"),
        "not_null": (c("user_id").isNull() | c("token_hash").isNull() | c("expires_at").isNull()
                     | c("is_used").isNull()),
        "unique_token_hash": c("_dup_hash"),
        "fk_user": c("user_id").isNotNull() & c("_user_ok").isNull()}))
    return _union(out)


def duplicate_project_names(spark: SparkSession, source) -> DataFrame:
    """Project names equal after trimming Unicode white space and lowercasing."""
    t = as_tables(spark, source)
    p = (t.projects.select("id", "name", F.lower(C.strip_ws("name")).alias("normalized"))
         .filter(F.col("normalized").isNotNull() & (F.col("normalized") != "")))
    return (p.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("projects"), F.countDistinct("name").alias("spellings"),
                 F.sort_array(F.collect_list("id")).alias("project_ids"))
            .filter(F.col("projects") >= 2)
            .select("normalized", "projects", "spellings", "project_ids"))


def email_case_collisions(spark: SparkSession, source) -> DataFrame:
    """Accounts whose addresses a login cannot tell apart, and which one a login reaches."""
    t = as_tables(spark, source)
    u = t.users.select("id", "email", C.email_key("email").alias("normalized"))
    return (u.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("id")).alias("user_ids"),
                 F.min(F.when(F.col("email") == F.col("normalized"), F.col("id"))).alias("reachable_id"))
            .filter(F.col("accounts") >= 2)
            .select("normalized", "accounts", "user_ids", "reachable_id"))


def resolve_login_emails(spark: SparkSession, source) -> DataFrame:
    """Every distinct typed login address resolved to the account a login finds, misses kept."""
    t = as_tables(spark, source)
    keys = (t.login_attempts.select(C.email_key("email").alias("email_key"))
            .filter(F.col("email_key") != "")
            .groupBy("email_key").agg(F.count(F.lit(1)).alias("attempts")))
    users = t.users.select(F.col("email").alias("email_key"), F.col("id").alias("user_id"),
                           "is_active", "role", "is_locked")
    return keys.join(users, "email_key", "left").select(
        "email_key", "attempts", "user_id", "is_active", "role", "is_locked")


def brute_force_emails(spark: SparkSession, source, threshold: int = 5,
                       window_minutes: int = 15) -> DataFrame:
    """Addresses with ``threshold`` failed logins inside a ``window_minutes`` window.

    For a failure at ``t`` the count in ``[t, t + window)`` is the difference of
    two running counts (failures before ``t + window`` minus failures before
    ``t``), read off probe rows in one sorted pass over all addresses. A hot
    address is spread over many tasks like any other.
    """
    t = as_tables(spark, source)
    fails = (t.login_attempts.filter(~F.col("password_ok"))
             .select("seq", "ts", C.email_key("email").alias("k"))
             .filter(F.col("k") != ""))
    width = F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    rows = _union([
        fails.select("k", F.col("ts").alias("t"), F.lit(1).alias("kind"), "seq",
                     F.lit(1).cast("long").alias("v"), F.lit("fail").alias("role")),
        fails.select("k", F.col("ts").alias("t"), F.lit(0).alias("kind"), "seq",
                     F.lit(0).cast("long").alias("v"), F.lit("lo").alias("role")),
        fails.select("k", (F.col("ts") + width).alias("t"), F.lit(0).alias("kind"), "seq",
                     F.lit(0).cast("long").alias("v"), F.lit("hi").alias("role")),
    ])
    # Probes sort before failures at the same instant: they count failures strictly before it.
    run = prefix_sums(rows, [F.col("k"), F.col("t"), F.col("kind"), F.col("seq"), F.col("role")],
                      {"n": "v"})
    probes = run.filter(F.col("kind") == 0).groupBy("k", "seq").agg(
        F.max(F.when(F.col("role") == "lo", F.col("n"))).alias("lo"),
        F.max(F.when(F.col("role") == "hi", F.col("n"))).alias("hi"))
    counted = fails.join(probes, ["k", "seq"]).withColumn("cnt", F.col("hi") - F.col("lo"))
    return (counted.groupBy(F.col("k").alias("email_key"))
            .agg(F.max("cnt").alias("max_failures"),
                 F.min(F.when(F.col("cnt") >= threshold, F.col("ts"))).alias("first_flag_at"),
                 F.count(F.lit(1)).alias("total_failures"))
            .filter(F.col("max_failures") >= threshold))


def cascade_delete(spark: SparkSession, source, user_ids=(), project_ids=(),
                   out_dir: str | None = None) -> DataFrame:
    """Delete users or projects with their sessions and reset tokens; list every removed row.

    Removed sessions are attributed to the user when both parents go. The four
    tables are written without the removed rows.
    """
    t = as_tables(spark, source)
    uid = [int(x) for x in user_ids]
    pid = [int(x) for x in project_ids]
    users = t.users.filter(F.col("id").isin(uid)) if uid else t.users.limit(0)
    projects = t.projects.filter(F.col("id").isin(pid)) if pid else t.projects.limit(0)
    s = t.work_sessions
    by_user = F.col("user_id").isin(uid) if uid else F.lit(False)
    by_project = F.col("project_id").isin(pid) if pid else F.lit(False)
    sessions = s.filter(by_user | by_project).withColumn(
        "cause", F.when(by_user, "user").otherwise("project"))
    tokens = t.reset_tokens.filter(F.col("user_id").isin(uid)) if uid else t.reset_tokens.limit(0)
    def rows(df, table, cause):
        return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                         cause.alias("cause"))

    removed = _union([
        rows(users, "users", F.lit("direct")),
        rows(projects, "projects", F.lit("direct")),
        rows(sessions, "work_sessions", F.col("cause")),
        rows(tokens, "reset_tokens", F.lit("user")),
    ])
    out = output_dir(spark, out_dir, "cascade_delete")
    keep = {
        "users": t.users.filter(~F.col("id").isin(uid)) if uid else t.users,
        "projects": t.projects.filter(~F.col("id").isin(pid)) if pid else t.projects,
        "work_sessions": s.filter(~(F.coalesce(by_user, F.lit(False))
                                    | F.coalesce(by_project, F.lit(False)))),
        "reset_tokens": (t.reset_tokens.filter(~F.col("user_id").isin(uid)) if uid
                         else t.reset_tokens),
    }
    for name, df in keep.items():
        write_snapshot(df, os.path.join(out, name))
    return removed


def seed_statuses(spark: SparkSession, source, names=("active", "inactive"),
                  out_dir: str | None = None) -> DataFrame:
    """Write the status table with every given name present; missing names get new ids in order."""
    t = as_tables(spark, source)
    wanted = []
    for n in names:
        if n not in wanted:
            wanted.append(n)
    given = spark.createDataFrame([(i, n) for i, n in enumerate(wanted)], "ord long, name string")
    existing = t.statuses
    missing = given.join(existing.select("name"), "name", "left_anti")
    base = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # The missing names are numbered in the given order; the list is a small parameter.
    added = missing.select(
        (base + F.row_number().over(Window.orderBy("ord"))).cast("long").alias("id"), "name")
    result = existing.select("id", "name").unionByName(added)
    path = write_snapshot(result, os.path.join(output_dir(spark, out_dir, "seed_statuses"), "statuses"))
    return spark.read.parquet(path)


def dedupe_request_logs(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries from every request log; report counts and write each log once.

    Logs are written partitioned by UTC day of request time, one row per ``seq``;
    a rerun over the same input writes the same rows.
    """
    t = as_tables(spark, source)
    out = output_dir(spark, out_dir, "dedupe_request_logs")
    stats = []
    for name in schemas.LOGS:
        raw = t.raw(name)
        once = t.log(name)
        (once.withColumn("day", C.utc_day("ts")).repartitionByRange("day", "seq")
         .sortWithinPartitions("seq")
         .write.mode("errorifexists").partitionBy("day")
         .parquet(os.path.join(out, name)))
        counts = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                         F.countDistinct("seq").alias("requests"),
                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                         F.countDistinct(C.utc_day("ts")).alias("days"))
        stats.append(counts.select(
            F.lit(name).alias("log_name"), "rows_read", "requests",
            (F.col("rows_read") - F.col("requests")).alias("repeats"), "first_ts", "last_ts", "days"))
    return _union(stats)


def arrival_lateness(spark: SparkSession, source) -> DataFrame:
    """How late requests arrive behind the latest earlier-arrived request time, per log.

    The latest ``ts`` among smaller ``seq`` values is a running maximum in
    arrival order, carried across partitions, so no log is read in one task.
    """
    t = as_tables(spark, source)
    out = []
    for name in schemas.LOGS:
        log = t.log(name).select("seq", "ts", C.micros("ts").alias("us"))
        run = prefix_max(log, [F.col("seq")], "us", "prev_max", inclusive=False)
        late = F.greatest(F.coalesce(F.col("prev_max") - F.col("us"), F.lit(0)), F.lit(0))
        run = run.withColumn("lateness", late)
        out.append(run.agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("lateness") > 0, 1)).alias("late_requests"),
            F.count(F.when(F.col("lateness") > C.MICROS_PER_MINUTE, 1)).alias("over_1m"),
            F.count(F.when(F.col("lateness") > C.MICROS_PER_HOUR, 1)).alias("over_1h"),
            F.count(F.when(F.col("lateness") > C.MICROS_PER_DAY, 1)).alias("over_1d"),
            F.coalesce(F.max("lateness"), F.lit(0)).cast("long").alias("max_lateness_micros"))
            .select(F.lit(name).alias("log_name"), "*"))
    return _union(out)
