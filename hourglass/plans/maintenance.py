"""Validated writes: registrations, user patches, project creation and project patches.

Each job turns a request log into ``(outcome per request, new table)``. Checks
that only need the stored tables are joins. The order-dependent parts are:

* registrations: the first valid request for an address wins; a later one
  finds it taken. That is a minimum per address, not a fold.
* user patches: whether an actor is an admin, and whether an address is held
  by someone else, depend on earlier accepted patches. They are resolved as a
  fixpoint: evaluate every patch against the role and address timelines built
  from the accepted patches of the previous round, until nothing changes. Each
  round is a handful of joins; dependencies point strictly back in time, so a
  chain of ``k`` dependent patches settles in ``k`` rounds.
* new ids: ``max(id)`` plus the request's rank among the accepted ones, from the
  distributed numbering (no global window).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.scan import global_position
from hourglass.sources import Tables, as_tables
from hourglass.sources.sinks import materialize, output_dir, write_snapshot

ORDER = ["ts", "seq"]


def _new_ids(accepted: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Give accepted requests ids above every existing id, in ``(ts, seq)`` order."""
    base = table.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = global_position(accepted, [F.col("ts"), F.col("seq")], "_rank")
    return numbered.withColumn(name, (base + F.col("_rank")).cast("long")).drop("_rank")


def _persist(spark: SparkSession, out: str, outcomes: DataFrame, table: DataFrame,
             table_name: str) -> DataFrame:
    path = os.path.join(out, "outcomes")
    outcomes.write.parquet(path)
    written = spark.read.parquet(path).select(*outcomes.columns)
    written.filter(~F.col("accepted")).write.parquet(os.path.join(out, "rejected"))
    write_snapshot(table, os.path.join(out, table_name))
    return written


# --------------------------------------------------------------------------- registrations

def registrations(t: Tables) -> DataFrame:
    """Registration requests with the reason their own values give to reject them (``_static``)."""
    r = (t.user_requests.filter(F.col("op") == "register").select("seq", "ts", "name", "email")
         .withColumn("stored_email", F.lower("email")))
    static = (F.when(F.col("email").isNull() | ~C.is_valid_email("email")
                     | (F.length("email") > 255), "invalid_email")
              .when(F.length("name") > 50, "name_too_long"))
    return r.withColumn("_static", static)


def registration_outcomes(t: Tables) -> DataFrame:
    r = registrations(t)
    existing = t.users.select(F.col("email").alias("stored_email"), F.lit(True).alias("_taken"))
    valid = r.filter(F.col("_static").isNull())
    first = (valid.groupBy("stored_email")
             .agg(F.min(F.struct(*ORDER)).alias("_first")))
    v = (valid.join(existing, "stored_email", "left").join(first, "stored_email")
         .withColumn("_won", F.col("_taken").isNull()
                     & (F.struct(*ORDER) == F.col("_first"))))
    accepted = _new_ids(v.filter("_won"), t.users, "user_id")
    acc = accepted.select("seq", "user_id")
    decided = (v.join(acc, "seq", "left")
               .select("seq", "ts", "name", "stored_email", "user_id",
                       F.when(F.col("user_id").isNull(), "email_taken").alias("reason")))
    rejected = r.filter(F.col("_static").isNotNull()).select(
        "seq", "ts", "name", "stored_email", F.lit(None).cast("long").alias("user_id"),
        F.col("_static").alias("reason"))
    return decided.unionByName(rejected).withColumn("accepted", F.col("reason").isNull())


def new_accounts(accepted: DataFrame) -> DataFrame:
    """Users rows of accepted registrations, with the defaults of a new account."""
    return accepted.select(
        F.col("user_id").alias("id"), "name", F.col("stored_email").alias("email"),
        F.lit(True).alias("is_active"), F.lit("user").alias("role"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(False).alias("is_locked"), F.lit(None).cast("timestamp").alias("last_failed_login"),
        F.lit(0).alias("failed_attempts"))


def register_users(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Validate registrations, reject taken or repeated addresses, add accounts with defaults.

    Writes the outcomes, the rejected requests and the users table with the new
    accounts (active, role ``user``, unlocked, no failures) under ``out_dir``.
    """
    t = as_tables(spark, source)
    # Stored, so that the outcomes and the new accounts hold the same ids.
    o = materialize(registration_outcomes(t))
    table = t.users.unionByName(new_accounts(o.filter("accepted")))
    out = output_dir(spark, out_dir, "register_users")
    written = _persist(spark, out, o, table, "users")
    return written.select("seq", "accepted", "reason", "user_id", "name", "stored_email")


# --------------------------------------------------------------------------- user patches

ROLES = ("user", "admin")


def user_patch_requests(t: Tables) -> DataFrame:
    p = t.user_requests.filter(F.col("op") == "patch")
    name_c = C.strip_ws("name")
    email_c = F.lower(C.strip_ws("email"))
    role_c = F.lower(C.strip_ws("role"))
    p = p.select("seq", "ts", "actor_id", F.col("user_id").alias("target"),
                 name_c.alias("name_c"), email_c.alias("email_c"), role_c.alias("role_c"),
                 "is_active")
    stored = t.users.select(F.col("id").alias("target"), F.lit(True).alias("_target_known"))
    actors = t.users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_actor_known"))
    field_reason = (
        F.when(F.col("name_c").isNotNull() & (F.col("name_c") == ""), "invalid_name")
        .when(F.length("name_c") > 50, "name_too_long")
        .when(F.col("email_c").isNotNull() & ((F.col("email_c") == "")
                                              | ~C.is_valid_email("email_c")), "invalid_email"))
    return (p.join(stored, "target", "left").join(actors, "actor_id", "left")
            .withColumn("_no_fields", F.col("name_c").isNull() & F.col("email_c").isNull()
                        & F.col("role_c").isNull() & F.col("is_active").isNull())
            .withColumn("_field_reason", field_reason)
            .withColumn("_bad_role", F.col("role_c").isNotNull() & ~F.col("role_c").isin(*ROLES)))


def patch_reason(admin: Column, taken: Column) -> Column:
    """Why a prepared user patch is refused, given whether its actor is an admin and its email is taken; null if it isn't."""
    return (
        F.when(F.col("_actor_known").isNull(), "forbidden")
        .when(~admin & ~F.col("actor_id").eqNullSafe(F.col("target")), "forbidden")
        .when(F.col("_target_known").isNull(), "not_found")
        .when(~admin & (F.col("role_c").isNotNull() | F.col("is_active").isNotNull()), "forbidden")
        .when(F.col("_no_fields"), "no_fields")
        .when(F.col("_field_reason").isNotNull(), F.col("_field_reason"))
        .when(taken, "email_taken")
        .when(F.col("_bad_role"), "invalid_role"))


def _timeline(stored: DataFrame, events: DataFrame, value: str) -> DataFrame:
    """Intervals ``[from, to)`` of a per-user value: stored first, then each accepted change.

    ``from``/``to`` are ``(ts, seq)`` structs; null means open-ended.
    """
    ev = events.select("user", F.struct(*ORDER).alias("at"), F.col(value).alias("v"))
    start = stored.select("user", F.lit(None).cast(ev.schema["at"].dataType).alias("at"),
                          F.col(value).alias("v"))
    allv = start.unionByName(ev)
    # Changes per user are few: this window holds one user's changes of one field.
    w = Window.partitionBy("user").orderBy(F.col("at").asc_nulls_first())
    return allv.withColumn("until", F.lead("at").over(w))


def _during(at, frm, until):
    after = frm.isNull() | (frm < at)
    before = until.isNull() | (at <= until)
    return after & before


def _decide(p: DataFrame, roles: DataFrame, emails: DataFrame) -> DataFrame:
    """Outcome of every patch against role and address timelines."""
    at = F.struct(*ORDER)
    pa = p.withColumn("_at", at)
    actor_role = (pa.select("seq", "actor_id", "_at")
                  .join(roles.withColumnRenamed("user", "actor_id"), "actor_id")
                  .filter(_during(F.col("_at"), F.col("at"), F.col("until")))
                  .select("seq", (F.col("v") == "admin").alias("_admin")))
    taken = (pa.filter(F.col("email_c").isNotNull()).select("seq", "target", "email_c", "_at")
             .join(emails.withColumnRenamed("v", "email_c"), "email_c")
             .filter((F.col("user") != F.col("target"))
                     & _during(F.col("_at"), F.col("at"), F.col("until")))
             .select("seq").distinct().withColumn("_taken", F.lit(True)))
    d = pa.join(actor_role, "seq", "left").join(taken, "seq", "left")
    reason = patch_reason(F.coalesce(F.col("_admin"), F.lit(False)), F.coalesce(F.col("_taken"), F.lit(False)))
    return d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("_at", "_admin", "_taken")


def patch_outcomes(t: Tables) -> DataFrame:
    """Acceptance of every user patch, settled as a fixpoint over the role and address timelines."""
    p = user_patch_requests(t)
    stored_roles = t.users.select(F.col("id").alias("user"), F.col("role").alias("role_c"))
    stored_emails = t.users.select(F.col("id").alias("user"), F.col("email").alias("email_c"))
    accepted = None
    while True:
        if accepted is None:
            role_events = stored_roles.limit(0).withColumn("ts", F.lit(None).cast("timestamp")) \
                .withColumn("seq", F.lit(None).cast("long"))
            email_events = stored_emails.limit(0).withColumn("ts", F.lit(None).cast("timestamp")) \
                .withColumn("seq", F.lit(None).cast("long"))
        else:
            role_events = accepted.filter(F.col("role_c").isNotNull()).select(
                F.col("target").alias("user"), "role_c", "ts", "seq")
            email_events = accepted.filter(F.col("email_c").isNotNull()).select(
                F.col("target").alias("user"), "email_c", "ts", "seq")
        roles = _timeline(stored_roles, role_events, "role_c")
        emails = _timeline(stored_emails, email_events, "email_c")
        decided = _decide(p, roles, emails)
        now = materialize(decided.filter("accepted").select("seq", "ts", "target", "role_c", "email_c"))
        if accepted is not None:
            # Both are sets of seqs: equal sizes and a full overlap mean nothing changed.
            size = now.count()
            if size == accepted.count() and now.join(accepted.select("seq"), "seq",
                                                     "left_semi").count() == size:
                return decided
        accepted = now


def patch_values(t: Tables, decided: DataFrame) -> DataFrame:
    """The target's values after each accepted patch (stored values, then the patches in order)."""
    users = t.users.select(F.col("id").alias("target"), F.col("name").alias("s_name"),
                           F.col("email").alias("s_email"), F.col("role").alias("s_role"),
                           F.col("is_active").alias("s_active"))
    acc = decided.filter("accepted")
    # One target's accepted patches: a window per patched user.
    w = (Window.partitionBy("target").orderBy(*ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = acc.select(
        "seq", "target", "ts",
        F.last("name_c", ignorenulls=True).over(w).alias("f_name"),
        F.last("email_c", ignorenulls=True).over(w).alias("f_email"),
        F.last("role_c", ignorenulls=True).over(w).alias("f_role"),
        F.last("is_active", ignorenulls=True).over(w).alias("f_active"))
    return filled.join(users, "target").select(
        "seq", F.col("target").alias("user_id"),
        F.coalesce("f_name", "s_name").alias("name"), F.coalesce("f_email", "s_email").alias("email"),
        F.coalesce("f_role", "s_role").alias("role"),
        F.when(F.col("f_active").isNotNull(), F.col("f_active")).otherwise(F.col("s_active"))
        .alias("is_active"),
        F.col("ts").alias("updated_at"))


def patch_users(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply partial user updates in ``(ts, seq)`` order with per-field permissions.

    One bad field rejects the whole patch. Writes the outcomes, the rejected
    patches and the updated users table under ``out_dir``.
    """
    t = as_tables(spark, source)
    decided = patch_outcomes(t)
    values = patch_values(t, decided)
    out = decided.select("seq", "accepted", "reason").join(values, "seq", "left").select(
        "seq", "accepted", "reason", "user_id", "name", "email", "role", "is_active", "updated_at")
    last = (values.groupBy("user_id")
            .agg(F.max(F.struct("updated_at", "seq", "name", "email", "role", "is_active")).alias("l")))
    users = t.users
    table = (users.join(last, users["id"] == last["user_id"], "left")
             .select("id", F.coalesce("l.name", "name").alias("name"),
                     F.coalesce("l.email", "email").alias("email"),
                     F.when(F.col("l").isNull(), F.col("is_active")).otherwise(F.col("l.is_active"))
                     .alias("is_active"),
                     F.coalesce("l.role", "role").alias("role"), "created_at",
                     F.coalesce("l.updated_at", "updated_at").alias("updated_at"),
                     "is_locked", "last_failed_login", "failed_attempts")
             .select(*users.columns))
    folder = output_dir(spark, out_dir, "patch_users")
    return _persist(spark, folder, out, table, "users")


def admin_grant_lineage(spark: SparkSession, source) -> DataFrame:
    """For each account made admin by a patch, the chain of granters back to an original admin.

    The chain is followed one link per round (a join of the open chains with the
    grants), so the work grows with chain depth, never with pairs.
    """
    t = as_tables(spark, source)
    decided = patch_outcomes(t)
    stored_roles = t.users.select(F.col("id").alias("user"), F.col("role").alias("role_c"))
    role_events = decided.filter(F.col("accepted") & F.col("role_c").isNotNull()).select(
        F.col("target").alias("user"), "role_c", "ts", "seq")
    roles = _timeline(stored_roles, role_events, "role_c")
    g = decided.filter(F.col("accepted") & (F.col("role_c") == "admin")).select(
        "seq", "ts", F.col("target").alias("user"), F.col("actor_id").alias("granter"),
        F.struct(*ORDER).alias("_at"))
    before = (g.join(roles, "user")
              .filter(_during(F.col("_at"), F.col("at"), F.col("until")))
              .filter(F.col("v") != "admin"))
    grants = materialize(before.select("seq", "ts", "user", "granter", "_at"))
    originals = t.users.filter(F.col("role") == "admin").select(F.col("id").alias("cur"),
                                                                 F.lit(True).alias("_orig"))
    last = (grants.groupBy("user").agg(F.max(F.struct("_at", "granter")).alias("l"))
            .select(F.col("user").alias("user_id"), F.col("l.granter").alias("granted_by"),
                    F.col("l._at.ts").alias("granted_at"), F.col("l._at").alias("_at")))
    chain = last.select("user_id", "granted_by", "granted_at", F.col("granted_by").alias("cur"),
                        F.col("_at").alias("cur_at"), F.lit(1).alias("depth"),
                        F.lit(False).alias("done"))
    while True:
        chain = chain.join(originals, "cur", "left").withColumn(
            "done", F.col("done") | F.col("_orig").isNotNull()).drop("_orig")
        prev = (chain.filter(~F.col("done")).select("user_id", "cur", "cur_at")
                .join(grants.withColumnRenamed("user", "cur"), "cur")
                .filter(F.col("_at") < F.col("cur_at"))
                .groupBy("user_id").agg(F.max(F.struct("_at", "granter")).alias("p")))
        chain = materialize(chain.join(prev, "user_id", "left")
                 .select("user_id", "granted_by", "granted_at",
                         F.when(F.col("p").isNotNull(), F.col("p.granter")).otherwise(F.col("cur"))
                         .alias("cur"),
                         F.when(F.col("p").isNotNull(), F.col("p._at")).otherwise(F.col("cur_at"))
                         .alias("cur_at"),
                         (F.col("depth") + F.col("p").isNotNull().cast("int")).alias("depth"),
                         (F.col("done") | F.col("p").isNull()).alias("done")))
        if chain.filter(~F.col("done")).limit(1).count() == 0:
            break
    return chain.select("user_id", "granted_by", "granted_at", F.col("cur").alias("root_id"),
                        F.col("depth").cast("int").alias("depth"))


# --------------------------------------------------------------------------- projects

def project_creations(t: Tables) -> DataFrame:
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.lit(True).alias("_status_known"))
    return (t.project_requests.filter(F.col("op") == "create").withColumn("name_c", C.strip_ws("name"))
            .join(statuses, "status_id", "left"))


def creation_reason(role: Column) -> Column:
    """Why a project is not created for an actor of this role (null: no such user); null if it is."""
    return (F.when(F.col("name_c").isNull() | (F.col("name_c") == ""), "empty_name")
            .when(F.col("status_id").isNull() | (F.col("status_id") <= 0), "invalid_status")
            .when(role.isNull(), "unauthorized")
            .when(role != "admin", "forbidden")
            .when(F.col("_status_known").isNull(), "unknown_status")
            .when(F.length("name_c") > 255, "name_too_long"))


def create_projects(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Admin-only project creation; accepted requests get new ids and are appended."""
    t = as_tables(spark, source)
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"))
    r = project_creations(t).join(actors, "actor_id", "left").withColumn("reason", creation_reason(F.col("_role")))
    accepted = _new_ids(r.filter(F.col("reason").isNull()), t.projects, "project_id")
    ok = accepted.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                         "project_id", F.col("name_c").alias("name"), "status_id",
                         F.col("ts").alias("created_at"))
    bad = r.filter(F.col("reason").isNotNull()).select(
        "seq", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("long").alias("project_id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("status_id"),
        F.lit(None).cast("timestamp").alias("created_at"))
    # Stored, so that the outcomes and the new projects hold the same ids.
    outcomes = materialize(ok.unionByName(bad))
    table = t.projects.unionByName(outcomes.filter("accepted").select(
        F.col("project_id").alias("id"), "name", "status_id", "created_at"))
    return _persist(spark, output_dir(spark, out_dir, "create_projects"), outcomes, table, "projects")


def project_patch_requests(t: Tables) -> DataFrame:
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.lit(True).alias("_status_known"))
    projects = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("s_name"),
                                 F.col("status_id").alias("s_status"), F.lit(True).alias("_known"))
    return (t.project_requests.filter(F.col("op") == "patch").withColumn("name_c", C.strip_ws("name"))
            .join(statuses, "status_id", "left").join(projects, "project_id", "left"))


def project_patch_reason(role: Column) -> Column:
    """Why a project patch by an actor of this role (null: no such user) is refused; null if it isn't."""
    return (F.when(role.isNull() | (role != "admin"), "forbidden")
            .when(F.col("name").isNull() & F.col("status_id").isNull(), "no_fields")
            .when(F.col("name").isNotNull() & (F.col("name_c") == ""), "empty_name")
            .when(F.col("status_id").isNotNull() & (F.col("status_id") <= 0), "invalid_status")
            .when(F.col("_known").isNull(), "not_found")
            .when(F.col("status_id").isNotNull() & F.col("_status_known").isNull(), "unknown_status"))


def patch_projects(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Admin-only partial updates of project name and status, composed in ``(ts, seq)`` order."""
    t = as_tables(spark, source)
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"))
    r = project_patch_requests(t).join(actors, "actor_id", "left").withColumn("reason", project_patch_reason(F.col("_role")))
    # One project's accepted patches: a window per patched project.
    w = (Window.partitionBy("project_id").orderBy(*ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    acc = r.filter(F.col("reason").isNull()).select(
        "seq", "ts", "project_id",
        F.coalesce(F.last("name_c", ignorenulls=True).over(w), F.col("s_name")).alias("name"),
        F.coalesce(F.last("status_id", ignorenulls=True).over(w), F.col("s_status")).alias("status_id"))
    ok = acc.select("seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                    "project_id", "name", "status_id")
    bad = r.filter(F.col("reason").isNotNull()).select(
        "seq", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("long").alias("project_id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("status_id"))
    outcomes = ok.unionByName(bad)
    last = (acc.groupBy("project_id").agg(F.max(F.struct("ts", "seq", "name", "status_id")).alias("l")))
    p = t.projects
    table = (p.join(last, p["id"] == last["project_id"], "left")
             .select("id", F.coalesce("l.name", "name").alias("name"),
                     F.coalesce("l.status_id", "status_id").alias("status_id"), "created_at"))
    return _persist(spark, output_dir(spark, out_dir, "patch_projects"), outcomes, table, "projects")
