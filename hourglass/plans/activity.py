"""Time and activity analytics over the session table.

Every job is a declarative DataFrame plan: filters and column selection reach
the parquet scan, aggregation is partial (map-side) before its one shuffle,
and dimension names are joined onto aggregated rows. Per-key windows are used
only where a key's rows are bounded (a project's users, a month's projects);
scans over a user's or project's whole history go through the range-partitioned
scans of ``hourglass.operators.scan``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.intervals import (covered, merge_intervals, overlapping_pairs, successors,
                                           sweep_peaks)
from hourglass.operators.quantiles import exact_quantiles
from hourglass.plans.common import DEFAULT_AS_OF
from hourglass.sources import as_tables
from hourglass.sources.sinks import materialize


def _sessions_with_duration(t, as_of):
    return t.work_sessions.withColumn("micros", C.duration_micros("start_at", "end_at", as_of))


def daily_user_hours(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions and time per user per UTC day of start; open sessions run to ``as_of``."""
    t = as_tables(spark, source)
    s = _sessions_with_duration(t, as_of)
    agg = (s.groupBy("user_id", C.utc_day("start_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count(F.when(F.col("end_at").isNull(), 1)).alias("open_sessions"),
                C.sum_micros("micros").alias("m")))
    return agg.select("user_id", "day", "sessions", "open_sessions",
                      C.trunc_seconds("m").alias("total_seconds"))


def weekly_project_hours(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, distinct users and time per project per ISO week (Monday, UTC) of start."""
    t = as_tables(spark, source)
    s = _sessions_with_duration(t, as_of)
    agg = (s.groupBy("project_id", C.week_start("start_at").alias("week_start"))
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.countDistinct("user_id").alias("users"),
                C.sum_micros("micros").alias("m")))
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (agg.join(names, "project_id", "left")
            .select("project_id", "project_name", "week_start", "sessions", "users",
                    C.trunc_seconds("m").alias("total_seconds")))


def _closed_with_project(t):
    return (t.work_sessions.filter(F.col("end_at").isNotNull() & F.col("project_id").isNotNull())
            .withColumn("micros", C.duration_micros("start_at", "end_at")))


def monthly_user_project_hours(spark: SparkSession, source) -> DataFrame:
    """Closed time per user, project and calendar month, with names for timesheets."""
    t = as_tables(spark, source)
    agg = (_closed_with_project(t)
           .groupBy("user_id", "project_id", C.month_start("start_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("sessions"), C.sum_micros("micros").alias("m")))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    projects = t.projects.select(F.col("id").alias("project_id"),
                                 F.col("name").alias("project_name"), "status_id")
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return (agg.join(users, "user_id", "left").join(projects, "project_id", "left")
            .join(statuses, "status_id", "left")
            .select("user_id", "user_name", "project_id", "project_name", "status_name", "month",
                    "sessions", C.trunc_seconds("m").alias("total_seconds")))


def day_pieces(sessions: DataFrame, as_of) -> DataFrame:
    """Split each non-empty session ``[start, end)`` at UTC midnights into per-day pieces.

    Adds ``day``, ``piece_start`` and ``piece_end``. A session yields one row per
    day it touches, so the output grows with covered days, not with pairs.
    """
    end = F.coalesce(F.col("end_at"), C.ts_lit(as_of))
    s = sessions.withColumn("_end", end).filter(F.col("_end") > F.col("start_at"))
    s = s.withColumn("day", F.explode(F.sequence(
        C.utc_day("start_at"),
        C.utc_day(F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 DAY"))))
    day0 = F.to_timestamp(F.col("day"))
    day1 = F.to_timestamp(F.date_add(F.col("day"), 1))
    return (s.withColumn("piece_start", F.greatest(F.col("start_at"), day0))
            .withColumn("piece_end", F.least(F.col("_end"), day1))
            .drop("_end"))


def daily_clipped_hours(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Time each user worked on each UTC day, sessions split at midnight."""
    t = as_tables(spark, source)
    pieces = day_pieces(t.work_sessions.select("id", "user_id", "start_at", "end_at"), as_of)
    pieces = pieces.withColumn("m", C.micros("piece_end") - C.micros("piece_start"))
    return (pieces.filter(F.col("m") > 0)
            .groupBy("user_id", "day")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("m").alias("micros")))


def weekly_overtime(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                    limit_hours: float = 40) -> DataFrame:
    """User weeks (Monday, UTC) whose logged time exceeds ``limit_hours``, and by how much."""
    t = as_tables(spark, source)
    s = _sessions_with_duration(t, as_of)
    agg = (s.groupBy("user_id", C.week_start("start_at").alias("week_start"))
           .agg(C.sum_micros("micros").alias("m"))
           .withColumn("total_seconds", C.trunc_seconds("m")))
    limit = int(round(limit_hours * 3600))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"))
    return (agg.filter(F.col("total_seconds") > limit).join(users, "user_id")
            .select("user_id", "user_name", "user_email", "week_start", "total_seconds",
                    (F.col("total_seconds") - F.lit(limit)).cast("long").alias("overtime_seconds")))


def hourly_start_heatmap(spark: SparkSession, source) -> DataFrame:
    """Sessions starting in each of the 168 hours of the week (Monday = 1), zeros included."""
    t = as_tables(spark, source)
    s = t.work_sessions.select(
        (F.expr("weekday(start_at)") + 1).cast("int").alias("weekday"),
        F.hour("start_at").cast("int").alias("hour"), "user_id")
    agg = s.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("sessions"),
                                           F.countDistinct("user_id").alias("users"))
    grid = spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(agg, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


DURATION_BUCKETS = [  # label, inclusive upper bound in microseconds
    ("under_15m", 15 * C.MICROS_PER_MINUTE),
    ("15m_1h", C.MICROS_PER_HOUR),
    ("1h_4h", 4 * C.MICROS_PER_HOUR),
    ("4h_8h", 8 * C.MICROS_PER_HOUR),
    ("8h_24h", 24 * C.MICROS_PER_HOUR),
]


def duration_bucket(m) -> F.Column:
    expr = F.when(C.col(m) < 0, "negative").when(C.col(m) == 0, "zero")
    for label, upper in DURATION_BUCKETS:
        expr = expr.when(C.col(m) <= upper, label)
    return expr.otherwise("over_24h")


def duration_histogram(spark: SparkSession, source) -> DataFrame:
    """Closed session lengths over fixed buckets, per status of the session's project."""
    t = as_tables(spark, source)
    s = (t.work_sessions.filter(F.col("end_at").isNotNull())
         .select("project_id", duration_bucket(C.duration_micros("start_at", "end_at")).alias("bucket")))
    counts = s.groupBy("project_id", "bucket").agg(F.count(F.lit(1)).alias("sessions"))
    projects = t.projects.select(F.col("id").alias("project_id"), "status_id")
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return (counts.join(projects, "project_id", "left").join(statuses, "status_id", "left")
            .groupBy("status_name", "bucket").agg(F.sum("sessions").cast("long").alias("sessions")))


def _closed_seconds(t):
    return (t.work_sessions.filter(F.col("end_at").isNotNull() & F.col("project_id").isNotNull())
            .select("project_id", "user_id",
                    (C.duration_micros("start_at", "end_at") / F.lit(1e6)).alias("d")))


def duration_quantiles(spark: SparkSession, source) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of closed session length per project."""
    t = as_tables(spark, source)
    q = exact_quantiles(_closed_seconds(t), "project_id", "d", {"median_seconds": 0.5,
                                                                "p90_seconds": 0.9})
    stats = _closed_seconds(t).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("d").alias("max_seconds"))
    return stats.join(q, "project_id").select("project_id", "sessions", "median_seconds",
                                              "p90_seconds", "max_seconds")


def approx_duration_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of closed session length per project from bounded sketches.

    ``percentile_approx`` keeps a mergeable summary of at most ``accuracy``
    entries per group, so a hot project costs the same memory as a cold one; the
    rank error is at most ``1 / accuracy`` of the group size.
    """
    t = as_tables(spark, source)
    agg = _closed_seconds(t).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("project_id", "sessions", F.col("q")[0].alias("p50_seconds"),
                      F.col("q")[1].alias("p90_seconds"))


def top_users_per_project(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` users with the most closed time on each project (ties by user id)."""
    t = as_tables(spark, source)
    agg = (_closed_with_project(t).groupBy("project_id", "user_id")
           .agg(F.count(F.lit(1)).alias("sessions"), C.sum_micros("micros").alias("m"))
           .withColumn("total_seconds", C.trunc_seconds("m")))
    # A project's window holds one row per user of that project: bounded by the user count.
    w = Window.partitionBy("project_id").orderBy(F.col("total_seconds").desc(), F.col("user_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return ranked.join(users, "user_id", "left").select(
        "project_id", "rank", "user_id", "user_name", "sessions", "total_seconds")


def top_projects_per_month(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` projects with the most closed time in each calendar month."""
    t = as_tables(spark, source)
    agg = (_closed_with_project(t)
           .groupBy(C.month_start("start_at").alias("month"), "project_id")
           .agg(F.countDistinct("user_id").alias("users"), C.sum_micros("micros").alias("m"))
           .withColumn("total_seconds", C.trunc_seconds("m")))
    w = Window.partitionBy("month").orderBy(F.col("total_seconds").desc(), F.col("project_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return ranked.join(names, "project_id", "left").select(
        "month", "rank", "project_id", "project_name", "users", "total_seconds")


def user_activity_span(spark: SparkSession, source) -> DataFrame:
    """Per user: first and last start, sessions, active UTC days and open sessions."""
    t = as_tables(spark, source)
    agg = (t.work_sessions.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.countDistinct(C.utc_day("start_at")).alias("active_days"),
                F.count(F.when(F.col("end_at").isNull(), 1)).alias("open_sessions"),
                F.min("start_at").alias("first_start"), F.max("start_at").alias("last_start")))
    users = t.users.select(F.col("id").alias("user_id"), "name", "is_active")
    return users.join(agg, "user_id", "left").select(
        "user_id", "name", "is_active",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("sessions", "active_days", "open_sessions")],
        "first_start", "last_start")


def idle_projects(spark: SparkSession, source, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Projects with no session started in ``[as_of - days, as_of]``, never-used ones included."""
    t = as_tables(spark, source)
    now = C.ts_lit(as_of)
    since = C.ts_lit(as_of - dt.timedelta(days=days) if isinstance(as_of, dt.datetime)
                     else dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=days))
    agg = (t.work_sessions.filter(F.col("project_id").isNotNull())
           .groupBy("project_id")
           .agg(F.count(F.when(F.col("start_at") < now, 1)).alias("sessions"),
                F.max(F.when(F.col("start_at") < now, F.col("start_at"))).alias("last_start"),
                F.count(F.when(F.col("start_at").between(since, now), 1)).alias("recent")))
    projects = t.projects.select(F.col("id").alias("project_id"), "name", "status_id")
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return (projects.join(agg, "project_id", "left")
            .filter(F.coalesce("recent", F.lit(0)) == 0)
            .join(statuses, "status_id", "left")
            .select("project_id", "name", "status_name",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "last_start"))


def inactive_project_hours(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Time still logged on projects whose status is not exactly 'active' (or is missing)."""
    t = as_tables(spark, source)
    projects = t.projects.select(F.col("id").alias("project_id"), "name", "status_id")
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    flagged = (projects.join(statuses, "status_id", "left")
               .filter(F.col("status_name").isNull() | (F.col("status_name") != "active")))
    s = _sessions_with_duration(t, as_of)
    agg = (s.join(flagged.select("project_id"), "project_id", "left_semi")
           .groupBy("project_id")
           .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"),
                F.count(F.when(F.col("end_at").isNull(), 1)).alias("open_sessions"),
                C.sum_micros("micros").alias("m"), F.max("start_at").alias("last_start")))
    return agg.join(flagged, "project_id").select(
        "project_id", "name", "status_name", "sessions", "users", "open_sessions",
        C.trunc_seconds("m").alias("total_seconds"), "last_start")


def forgotten_timers(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                     threshold_hours: float = 24) -> DataFrame:
    """Open sessions running at least ``threshold_hours`` at ``as_of``."""
    t = as_tables(spark, source)
    open_micros = C.micros(C.ts_lit(as_of)) - C.micros("start_at")
    s = (t.work_sessions.filter(F.col("end_at").isNull())
         .withColumn("open_micros", open_micros)
         .filter(F.col("open_micros") >= int(threshold_hours * C.MICROS_PER_HOUR)))
    users = t.users.select(F.col("id").alias("user_id"), F.col("email").alias("user_email"))
    projects = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (s.join(users, "user_id", "left").join(projects, "project_id", "left")
            .select(F.col("id").alias("session_id"), "user_id", "user_email", "project_id",
                    "project_name", "start_at", "open_micros"))


def session_anomalies(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions with a suspect value: backwards, empty, overlong, future, or dangling keys."""
    t = as_tables(spark, source)
    users = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    projects = t.projects.select(F.col("id").alias("project_id"), F.lit(True).alias("_p"))
    s = t.work_sessions.join(users, "user_id", "left").join(projects, "project_id", "left")
    d = C.duration_micros("start_at", "end_at")
    flags = {
        "backwards": F.coalesce(F.col("end_at") < F.col("start_at"), F.lit(False)),
        "zero_length": F.coalesce(F.col("end_at") == F.col("start_at"), F.lit(False)),
        "over_24h": F.coalesce(d > C.MICROS_PER_DAY, F.lit(False)),
        "future": F.col("start_at") > C.ts_lit(as_of),
        "no_project": F.col("project_id").isNull(),
        "unknown_project": F.col("project_id").isNotNull() & F.col("_p").isNull(),
        "unknown_user": F.col("_u").isNull(),
        "created_early": F.coalesce(F.col("created_at") < F.col("start_at"), F.lit(False)),
    }
    out = s.select(F.col("id").alias("session_id"), *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.filter(any_flag)


def weekly_retention_cohorts(spark: SparkSession, source) -> DataFrame:
    """Users by week of first session, and how many of them log time in each later week."""
    t = as_tables(spark, source)
    user_weeks = t.work_sessions.select("user_id", C.week_start("start_at").alias("week")).distinct()
    first = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(first, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size",
                                                    "active")


def note_word_counts(spark: SparkSession, source) -> DataFrame:
    """Word frequencies in session notes: lowercased runs of Unicode letters and digits."""
    t = as_tables(spark, source)
    words = (t.work_sessions.filter(F.col("note").isNotNull())
             .select("id", "user_id",
                     F.explode(F.regexp_extract_all(F.lower("note"), F.lit(r"[\p{L}\p{N}]+"), 0))
                     .alias("word")))
    per_session = words.groupBy("word", "id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("word").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"))


def active_sessions(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open sessions with their user and elapsed time at ``as_of`` (seconds rounded, minutes cut)."""
    t = as_tables(spark, source)
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"))
    secs = C.round_seconds(C.micros(C.ts_lit(as_of)) - C.micros("start_at"))
    return (t.work_sessions.filter(F.col("end_at").isNull()).join(users, "user_id")
            .select(F.col("id").alias("session_id"), "project_id", "user_id", "user_name",
                    "user_email", "start_at", secs.alias("active_seconds"))
            .withColumn("active_minutes", C.idiv("active_seconds", 60)))


def busy_intervals(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's time covered by at least one session, as maximal disjoint intervals."""
    t = as_tables(spark, source)
    iv = covered(t.work_sessions.select("id", "user_id", "start_at", "end_at"), as_of)
    return merge_intervals(iv, "user_id", "start_at", "end", "id")


def overlapping_sessions(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of sessions of the same user whose intervals overlap, with the overlap length."""
    t = as_tables(spark, source)
    iv = covered(t.work_sessions.select("id", "user_id", "start_at", "end_at"), as_of)
    return overlapping_pairs(iv, "user_id", "start_at", "end", "id")


def session_gaps(spark: SparkSession, source) -> DataFrame:
    """Idle time between each closed session and the same user's next session (by start, id)."""
    t = as_tables(spark, source)
    rows = t.work_sessions.select("id", "user_id", "start_at", "end_at")
    nxt = successors(rows, "user_id", ["start_at", "id"])
    return (nxt.filter(F.col("end_at").isNotNull())
            .select(F.col("id").alias("session_id"), "user_id",
                    F.col("next_id").alias("next_session_id"),
                    (C.micros("next_start_at") - C.micros("end_at")).alias("gap_micros")))


def peak_concurrency(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Largest number of a project's sessions running at once in each UTC day, and when."""
    t = as_tables(spark, source)
    pieces = day_pieces(t.work_sessions.select("id", "project_id", "start_at", "end_at"), as_of)
    return sweep_peaks(pieces, ["project_id", "day"], "piece_start", "piece_end", "id")


def concurrent_sessions_hourly(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions (and distinct users) running at every whole UTC hour up to ``as_of``."""
    t = as_tables(spark, source)
    iv = covered(t.work_sessions.select("user_id", "start_at", "end_at"), as_of)
    first = F.date_trunc("hour", F.col("start_at"))
    first = F.when(first < F.col("start_at"), first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
    last = F.date_trunc("hour", F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    last = F.least(last, F.date_trunc("hour", C.ts_lit(as_of)))
    hours = (iv.select("user_id", first.alias("h0"), last.alias("h1"))
             .filter(F.col("h0") <= F.col("h1"))
             .select("user_id", F.explode(F.sequence("h0", "h1", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("running"),
                                     F.countDistinct("user_id").alias("users"))


def approx_daily_active_users(spark: SparkSession, source, lg_k: int = 16) -> DataFrame:
    """Distinct users starting a session per UTC day, estimated with mergeable HLL sketches.

    Sketches are built per task and merged, so a day's users are never
    gathered in one place; with ``lg_k = 16`` the relative error stays well
    under 2% and small days are counted exactly.
    """
    t = as_tables(spark, source)
    return (t.work_sessions.groupBy(C.utc_day("start_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
                 .alias("users_estimate")))


def approx_distinct_users_per_project_day(spark: SparkSession, source, lg_k: int = 14) -> DataFrame:
    """Distinct users per project and UTC day from HLL sketches (exact for small counts)."""
    t = as_tables(spark, source)
    return (t.work_sessions.groupBy("project_id", C.utc_day("start_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
                 .alias("users_estimate")))


def approx_heavy_hitter_projects(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """Projects holding at least ``share`` of all sessions with a project.

    Counting per project is partially aggregated in every task, so the shuffle
    carries at most one row per project and task; the counts are exact, which
    is within any error bound a sketch would give.
    """
    t = as_tables(spark, source)
    s = t.work_sessions.filter(F.col("project_id").isNotNull())
    counts = s.groupBy("project_id").agg(F.count(F.lit(1)).alias("est_sessions"))
    n = s.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_sessions") >= n * F.lit(share))


def collaboration_components(spark: SparkSession, source) -> DataFrame:
    """Groups of users linked by shared projects, labelled by their smallest user id.

    Min-label propagation over the user-project graph: a project takes the
    smallest label of its users, a user the smallest label of its projects, and
    each label then jumps to its own label's label (path halving). A busy
    project costs one partially aggregated minimum, never pairs of its users.
    Each round is checkpointed; the loop stops when no label changes.
    """
    t = as_tables(spark, source)
    s = t.work_sessions
    edges = materialize(s.filter(F.col("project_id").isNotNull()).select("user_id", "project_id")
                        .distinct())
    labels = materialize(s.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:
        by_project = (edges.join(labels, "user_id").groupBy("project_id")
                      .agg(F.min("label").alias("plabel")))
        via = (edges.join(by_project, "project_id").groupBy("user_id")
               .agg(F.min("plabel").alias("via")))
        step = (labels.join(via, "user_id", "left")
                .select("user_id", F.least("label", F.coalesce("via", "label")).alias("label")))
        hop = step.select(F.col("user_id").alias("label"), F.col("label").alias("hop"))
        new = materialize(step.join(hop, "label", "left")
                          .select("user_id", F.least("label", F.coalesce("hop", "label")).alias("label")))
        changed = (new.join(labels.withColumnRenamed("label", "old"), "user_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("component_id"), "component_size")


def forecast_project_hours(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                           alpha: float = 0.5) -> DataFrame:
    """Next week's hours per project: an exponentially weighted mean of its weekly history.

    History is the closed time per ISO week of start, for the weeks before the
    week holding ``as_of`` (the forecast week). Weeks without sessions count as
    zero; their weights are summed in closed form, so the series is never
    expanded. Also reported: the last complete week and the mean of the last four.
    """
    t = as_tables(spark, source)
    target = C.week_start(C.ts_lit(as_of))
    weekly = (t.work_sessions.filter(F.col("end_at").isNotNull() & F.col("project_id").isNotNull())
              .withColumn("week", C.week_start("start_at"))
              .filter(F.col("week") < target)
              .groupBy("project_id", "week")
              .agg((C.sum_micros(C.duration_micros("start_at", "end_at")) / F.lit(3.6e9))
                   .cast("double").alias("hours")))
    age = (F.datediff(target, F.col("week")) / 7 - 1).cast("int")
    decay = 1.0 - alpha
    agg = (weekly.withColumn("age", age)
           .groupBy("project_id")
           .agg(F.max("age").alias("oldest"),
                F.sum(F.col("hours") * F.pow(F.lit(decay), F.col("age"))).alias("weighted"),
                F.sum(F.when(F.col("age") == 0, F.col("hours")).otherwise(0.0)).alias("last_week_hours"),
                (F.sum(F.when(F.col("age") < 4, F.col("hours")).otherwise(0.0)) / 4.0).alias("mean_4w_hours")))
    weights = (F.lit(1.0) - F.pow(F.lit(decay), F.col("oldest") + 1)) / F.lit(alpha)
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return (agg.join(names, "project_id", "left")
            .select("project_id", "project_name", target.alias("week_start"),
                    (F.col("oldest") + 1).cast("long").alias("history_weeks"),
                    "last_week_hours", "mean_4w_hours",
                    (F.col("weighted") / weights).alias("forecast_hours")))


def predict_open_session_end(spark: SparkSession, source, as_of=DEFAULT_AS_OF,
                             min_support: int = 5, accuracy: int = 1000) -> DataFrame:
    """Expected stop time of each open session from closed sessions like it.

    The typical length is the median closed length of the most specific group
    with at least ``min_support`` sessions: same user, project and start hour;
    then user and project; user; project; everyone. Medians come from bounded
    ``percentile_approx`` sketches, so busy users and projects cost no more
    memory than quiet ones. A session already running longer than its typical
    length is flagged ``overdue`` and expected to stop at ``as_of``.
    """
    t = as_tables(spark, source)
    closed = (t.work_sessions.filter(F.col("end_at").isNotNull())
              .select("user_id", "project_id", F.hour("start_at").alias("hour"),
                      (C.duration_micros("start_at", "end_at") / F.lit(1e6)).alias("d"))
              .filter(F.col("d") >= 0))
    levels = [("user_project_hour", ["user_id", "project_id", "hour"]),
              ("user_project", ["user_id", "project_id"]), ("user", ["user_id"]),
              ("project", ["project_id"])]
    opened = (t.work_sessions.filter(F.col("end_at").isNull())
              .select(F.col("id").alias("session_id"), "user_id", "project_id", "start_at",
                      F.hour("start_at").alias("hour")))
    picks = []
    for name, keys in levels:
        stats = (closed.groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias(f"n_{name}"),
                      F.percentile_approx("d", 0.5, accuracy).alias(f"m_{name}"))
                 .filter(F.col(f"n_{name}") >= min_support))
        opened = opened.join(stats, keys, "left")
        picks.append(name)
    overall = closed.agg(F.count(F.lit(1)).alias("n_all"),
                         F.percentile_approx("d", 0.5, accuracy).alias("m_all"))
    opened = (opened.withColumn("n_all", overall.select("n_all").scalar())
              .withColumn("m_all", overall.select("m_all").scalar()))
    picks.append("all")
    basis = F.coalesce(*[F.when(F.col(f"m_{p}").isNotNull(), F.lit(p)) for p in picks])
    median = F.coalesce(*[F.col(f"m_{p}") for p in picks])
    support = F.coalesce(*[F.when(F.col(f"m_{p}").isNotNull(), F.col(f"n_{p}")) for p in picks])
    expected = F.timestamp_micros(C.micros("start_at") + (median * 1e6).cast("long"))
    now = C.ts_lit(as_of)
    return opened.select(
        "session_id", "user_id", "project_id", "start_at", basis.alias("basis"),
        support.cast("long").alias("support"), median.alias("typical_seconds"),
        F.greatest(expected, now).alias("predicted_end"), (expected < now).alias("overdue"))


def week_pieces(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Split intervals ``[start, end)`` at Monday 00:00 UTC; adds ``week_start``, ``piece_start``, ``piece_end``."""
    last = C.week_start(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    s = intervals.withColumn("week_start", F.explode(F.sequence(
        C.week_start(start), last, F.expr("INTERVAL 7 DAYS"))))
    w0 = F.to_timestamp(F.col("week_start"))
    w1 = F.to_timestamp(F.date_add(F.col("week_start"), 7))
    return (s.withColumn("piece_start", F.greatest(F.col(start), w0))
            .withColumn("piece_end", F.least(F.col(end), w1)))


def weekly_user_utilization(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user and ISO week: time logged, time busy (covered by any session) and time double-booked.

    Sessions cover ``[start_at, end)`` with open sessions running to ``as_of``
    (empty and backwards ones cover nothing) and are split at week boundaries.
    ``logged_micros`` sums the sessions' parts in the week, ``busy_micros`` the
    union of them (merged with the distributed interval merge), so
    ``double_booked_micros`` is the time counted twice by overlapping sessions.
    """
    t = as_tables(spark, source)
    iv = covered(t.work_sessions.select("id", "user_id", "start_at", "end_at"), as_of)
    logged = (week_pieces(iv, "start_at", "end")
              .groupBy("user_id", "week_start")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.sum(C.micros("piece_end") - C.micros("piece_start")).alias("logged_micros")))
    merged = merge_intervals(iv, "user_id", "start_at", "end", "id")
    busy = (week_pieces(merged, "interval_start", "interval_end")
            .groupBy("user_id", "week_start")
            .agg(F.sum(C.micros("piece_end") - C.micros("piece_start")).alias("busy_micros")))
    return (logged.join(busy, ["user_id", "week_start"])
            .select("user_id", "week_start", "sessions", "logged_micros", "busy_micros",
                    (F.col("logged_micros") - F.col("busy_micros")).alias("double_booked_micros")))
