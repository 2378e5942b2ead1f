"""Listings: sessions, users, statuses and projects, as a caller of the service sees them.

Each listing filters first (the filters reach the parquet scan), joins the
dimensions, numbers the matches in their documented order and cuts a page.
A page is a top-k; the whole listing (``page=None``) is numbered with the
distributed numbering of ``hourglass.operators.paging``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.paging import DEFAULT_PAGE_SIZE, check_page, number_rows, page_rows
from hourglass.plans.common import DEFAULT_AS_OF, DEFAULT_VIEWER, Viewer
from hourglass.plans.reports import scope_to_viewer
from hourglass.sources import Tables, as_tables



def session_order():
    """Newest first; ties by id, newest id first."""
    return [F.col("start_at").desc(), F.col("session_id").desc()]


def matching_sessions(t: Tables, viewer: Viewer, user_id=None, project_id=None, active=None,
                      search: str | None = None) -> DataFrame:
    """Sessions with a known user and project that the viewer may see and that match the filters."""
    for name, value in (("user_id", user_id), ("project_id", project_id)):
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive")
    s = scope_to_viewer(t.work_sessions, viewer, user_id)
    if project_id is not None:
        s = s.filter(F.col("project_id") == project_id)
    if active is True:
        s = s.filter(F.col("end_at").isNull())
    elif active is False:
        s = s.filter(F.col("end_at").isNotNull())
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"),
                           F.col("is_active").alias("user_is_active"))
    projects = t.projects.select(F.col("id").alias("project_id"),
                                 F.col("name").alias("project_name"),
                                 F.col("status_id").alias("project_status_id"))
    statuses = t.statuses.select(F.col("id").alias("project_status_id"),
                                 F.col("name").alias("project_status_name"))
    rows = (s.join(users, "user_id").join(projects, "project_id")
            .join(statuses, "project_status_id", "left"))
    if search is not None:
        # The session search term is trimmed of white space before matching.
        term = search.strip()
        rows = rows.filter(C.prefix_match(["project_name", "user_name", "user_email", "note"], term))
    return rows.select(
        F.col("id").alias("session_id"), "user_id", "user_name", "user_email", "user_is_active",
        "project_id", "project_name",
        F.when(F.col("project_status_name").isNull(), F.lit(0).cast("long"))
        .otherwise(F.col("project_status_id")).alias("project_status_id"),
        F.coalesce("project_status_name", F.lit("")).alias("project_status_name"),
        "start_at", "end_at", F.coalesce("note", F.lit("")).alias("note"), "created_at",
        F.when(F.col("end_at").isNull(), "active").otherwise("inactive").alias("status"))


LIST_SESSION_COLUMNS = ["position", "total_records", "session_id", "user_id", "user_name",
                        "user_email", "user_is_active", "project_id", "project_name",
                        "project_status_id", "project_status_name", "start_at", "end_at", "note",
                        "created_at", "status"]


def list_sessions(spark: SparkSession, source, viewer: Viewer = DEFAULT_VIEWER, user_id=None,
                  project_id=None, active=None, search: str | None = None, page: int | None = None,
                  page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """A page of sessions, newest first, with user, project and status, and the match count."""
    t = as_tables(spark, source)
    matches = matching_sessions(t, viewer, user_id, project_id, active, search)
    return page_rows(matches, session_order(), page, page_size).select(*LIST_SESSION_COLUMNS)


def session_page_metadata(spark: SparkSession, source, viewer: Viewer = DEFAULT_VIEWER,
                          user_id=None, project_id=None, active=None, search: str | None = None,
                          page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Paging metadata of a session listing; all zeros when the page holds no session."""
    check_page(page, page_size)
    t = as_tables(spark, source)
    matches = matching_sessions(t, viewer, user_id, project_id, active, search)
    total = matches.select(F.count(F.lit(1))).scalar()
    filled = total > F.lit((page - 1) * page_size)
    last = F.ceil(total / F.lit(page_size)).cast("long")

    def pick(v):
        return F.when(filled, v).otherwise(F.lit(0)).cast("long")

    return spark.range(1).select(
        pick(F.lit(page)).alias("current_page"), pick(F.lit(page_size)).alias("page_size"),
        pick(F.lit(1)).alias("first_page"), pick(last).alias("last_page"),
        pick(total).alias("total_records"))


USER_SORT_COLUMNS = ("id", "email", "name")


def user_order(sort: str):
    desc = sort.startswith("-")
    column = sort[1:] if desc else sort
    if column not in USER_SORT_COLUMNS:
        raise ValueError(f"sort must be one of {USER_SORT_COLUMNS}, optionally prefixed with '-'")
    key = F.col(column).desc_nulls_first() if desc else F.col(column).asc_nulls_last()
    return [key] if column == "id" else [key, F.col("id").asc()]


def list_users(spark: SparkSession, source, viewer: Viewer = DEFAULT_VIEWER, search: str = "",
               is_active: bool | None = None, is_locked: bool | None = None,
               role: str | None = None, sort: str = "id", page: int | None = None,
               page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Admin-only user list: searched (untrimmed prefix), filtered, sorted and paged."""
    order = user_order(sort)
    t = as_tables(spark, source)
    u = t.users
    if not viewer.is_admin:
        u = u.filter(F.lit(False))
    u = u.filter(C.prefix_match(["email", "name"], search))
    if is_active is not None:
        u = u.filter(F.col("is_active") == F.lit(is_active))
    if is_locked is not None:
        u = u.filter(F.col("is_locked") == F.lit(is_locked))
    if role is not None:
        u = u.filter(F.col("role") == F.lit(role))
    matches = u.select("id", "name", "email", "role", "is_active", "created_at", "updated_at")
    return page_rows(matches, order, page, page_size).select(
        "position", "total_records", "id", "name", "email", "role", "is_active", "created_at",
        "updated_at")


def list_statuses(spark: SparkSession, source) -> DataFrame:
    """The status dimension numbered by ascending id."""
    t = as_tables(spark, source)
    return number_rows(t.statuses, [F.col("id").asc()]).select("position", "id", "name")


ACTIVE_SESSION_TYPE = ("array<struct<project_id:bigint,user_id:bigint,user_name:string,"
                       "user_email:string,start_at:timestamp,active_minutes:bigint>>")


def project_overview(spark: SparkSession, source, viewer: Viewer = DEFAULT_VIEWER,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every project with a known status, its all-time closed time and, for admins, its open sessions.

    Closed time is summed first and rounded once (halves away from zero). Open
    sessions are gathered per project; a project holds at most one open session
    per user, so each list is bounded by the user count.
    """
    t = as_tables(spark, source)
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    projects = t.projects.select(F.col("id").alias("project_id"), "name", "status_id") \
        .join(statuses, "status_id")
    closed = (t.work_sessions.filter(F.col("end_at").isNotNull() & F.col("project_id").isNotNull())
              .groupBy("project_id")
              .agg(C.sum_micros(C.duration_micros("start_at", "end_at")).alias("m")))
    out = projects.join(closed, "project_id", "left").withColumn(
        "total_seconds", F.coalesce(C.round_seconds("m"), F.lit(0).cast("long")))
    empty = F.array().cast(ACTIVE_SESSION_TYPE)
    if viewer.is_admin:
        users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                               F.col("email").alias("user_email"))
        mins = C.idiv(C.round_seconds(C.micros(C.ts_lit(as_of)) - C.micros("start_at")), 60)
        live = (t.work_sessions.filter(F.col("end_at").isNull() & F.col("project_id").isNotNull())
                .join(users, "user_id")
                .select("project_id", F.struct(
                    F.col("start_at").alias("k1"), F.col("user_id").alias("k2"),
                    F.col("id").alias("k3"),
                    F.struct("project_id", "user_id", "user_name", "user_email", "start_at",
                             mins.alias("active_minutes")).alias("v")).alias("e"))
                .groupBy("project_id")
                .agg(F.sort_array(F.collect_list("e")).alias("es"))
                .select("project_id", F.transform("es", lambda e: e["v"]).alias("active_sessions")))
        out = out.join(live, "project_id", "left")
        active = F.coalesce("active_sessions", empty)
    else:
        active = empty
    out = out.select("project_id", "name", "status_id", "status_name", "total_seconds",
                     C.format_minutes("total_seconds").alias("total_durations"),
                     active.alias("active_sessions"))
    numbered = number_rows(out, [F.col("name").asc_nulls_last(), F.col("project_id").asc()],
                           total="project_count")
    return numbered.select(
        "position", "project_count", "project_id", "name", "status_id", "status_name",
        "total_seconds", "total_durations", "active_sessions")
