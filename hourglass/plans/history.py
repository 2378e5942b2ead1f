"""Jobs that look back: the statuses of projects over time, weeks changed by late entries, and timesheets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import columns as C
from hourglass.operators.scan import prefix_sums
from hourglass.plans.common import DEFAULT_AS_OF
from hourglass.plans.maintenance import project_patch_reason, project_patch_requests
from hourglass.plans.reports import write_json_lines
from hourglass.sources import Tables, as_tables
from hourglass.sources.sinks import materialize, output_dir

# Before and after every session, in microseconds.
EVER = 1 << 60


def status_intervals(t: Tables) -> DataFrame:
    """``project_id, status_id, from_us, to_us``: the longest intervals in which each project keeps its status."""
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("_role"))
    accepted = (project_patch_requests(t).filter("status_id IS NOT NULL").join(actors, "actor_id", "left")
                .filter(project_patch_reason(F.col("_role")).isNull()))
    set_at = (accepted.groupBy("project_id", C.micros("ts").alias("from_us"))
              .agg(F.max(F.struct("seq", "status_id"))["status_id"].alias("status_id")))
    stored = t.projects.select(F.col("id").alias("project_id"), F.lit(-EVER).alias("from_us"), "status_id")
    # The status changes of one project.
    own = Window.partitionBy("project_id").orderBy("from_us")
    changes = (stored.unionByName(set_at).withColumn("_before", F.lag("status_id").over(own))
               .filter((F.col("from_us") == -EVER) | (F.col("_before") != F.col("status_id"))))
    return changes.select("project_id", "status_id", "from_us", F.lead("from_us", 1, EVER).over(own).alias("to_us"))


def project_status_history(spark: SparkSession, source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each interval in which a project held a status, with its sessions and the time logged in it.

    Sessions are split where the status changes, without pairing them with intervals: up to a
    moment, the time logged is the sum of (moment - start) over the sessions started before,
    less that of (moment - end) over those ended. One sorted pass over all starts, ends
    and changes gives these sums, and an interval takes the difference between its two ends.
    """
    t = as_tables(spark, source)
    intervals = materialize(status_intervals(t))
    sessions = t.work_sessions.select("project_id", C.micros("start_at").alias("start"),
                                      C.micros(F.coalesce("end_at", C.ts_lit(as_of))).alias("end")).filter("end > start")
    # At one moment, ends come before the change and starts after it.
    edges = F.array(F.struct(F.lit(0).alias("side"), F.col("end").alias("at")), F.struct(F.lit(2).alias("side"), F.col("start").alias("at")))
    events = sessions.select("project_id", F.explode(edges).alias("e")).select("project_id", "e.*")
    probes = intervals.select("project_id", F.lit(1).alias("side"), F.explode(F.array("from_us", "to_us")).alias("at")).distinct()
    number = "decimal(38,0)"
    rows = events.unionByName(probes).select(
        "*", (F.col("side") == 2).cast("long").alias("_start"), (F.col("side") == 0).cast("long").alias("_end"),
        F.when(F.col("side") == 2, F.col("at")).when(F.col("side") == 0, -F.col("at")).otherwise(0).cast(number).alias("_times"))
    run = prefix_sums(rows, [F.col(c) for c in ("project_id", "at", "side")], {"starts": "_start", "ends": "_end", "times": "_times"})
    logged = (F.col("at").cast("decimal(20,0)") * (F.col("starts") - F.col("ends")).cast("decimal(17,0)") - F.col("times")).cast(number)
    known = materialize(run.filter("side = 1").select("project_id", "at", "starts", "ends", logged.alias("logged")))
    ends = {side: known.select("project_id", F.col("at").alias(f"{side}_us"), *[F.col(c).alias(f"{side}_{c}") for c in ("starts", "ends", "logged")])
            for side in ("from", "to")}
    statuses = t.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    moment = lambda c: F.when(F.abs(c) != EVER, F.timestamp_micros(c))
    return (intervals.join(ends["from"], ["project_id", "from_us"]).join(ends["to"], ["project_id", "to_us"])
            .join(statuses, "status_id", "left").select(
                "project_id", "status_id", "status_name", moment("from_us").alias("valid_from"), moment("to_us").alias("valid_to"),
                (F.col("to_starts") - F.col("from_ends")).cast("long").alias("sessions"),
                C.trunc_seconds(F.col("to_logged") - F.col("from_logged")).alias("total_seconds")))


def restated_weeks(spark: SparkSession, source) -> DataFrame:
    """User weeks whose logged time changed after the week was over, before and after the late entries."""
    t = as_tables(spark, source)
    s = t.work_sessions.filter("end_at IS NOT NULL").select(
        "user_id", C.week_start("start_at").alias("week_start"), C.duration_micros("start_at", "end_at").alias("micros"), "created_at")
    over = F.date_add("week_start", 7).cast("timestamp")
    s = s.withColumn("late", F.coalesce(F.col("created_at") >= over, F.lit(False)))
    in_time = C.sum_micros(F.when(~F.col("late"), F.col("micros")).otherwise(0))
    return (s.groupBy("user_id", "week_start").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("late").alias("late_sessions"),
        C.trunc_seconds(in_time).alias("seconds_before"), C.trunc_seconds(C.sum_micros("micros")).alias("seconds_now"),
        F.max(F.when(F.col("late"), F.col("created_at"))).alias("last_entry_at")).filter("late_sessions > 0"))


def timesheets(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A nested timesheet for each user and week, with days, their projects and notes.

    Built from the bottom: notes and totals of a project's day, then days, then weeks, so each
    step only gathers what one person did in that time. Sessions are brought together by user
    first, so that notes are shuffled once and not again at each level. Sessions without a known
    project count for the day and the week only.
    """
    names = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), F.lit(True).alias("known"))
    noted = F.when(C.strip_ws("note") != "", F.struct("start_at", "id", "note"))
    s = (t.work_sessions.repartition("user_id")
         .withColumn("micros", C.duration_micros("start_at", "end_at", as_of)).withColumn("day", C.utc_day("start_at"))
         .join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    projects = (s.groupBy("user_id", "day", "project_id").agg(
        F.count(F.lit(1)).alias("n"), C.sum_micros("micros").alias("micros"), F.array_sort(F.collect_list(noted)).alias("noted"))
        .join(names, "project_id", "left"))

    def entry(*first, last=()):
        return F.struct(*first, F.col("n").alias("total_sessions"), C.format_days(C.trunc_seconds("micros")).alias("total_durations"), *last)

    project = F.when(F.col("known"), entry("project_id", "project_name", last=[F.col("noted.note").alias("notes")]))
    days = projects.groupBy("user_id", "day").agg(
        F.array_sort(F.collect_list(project)).alias("projects"), F.sum("n").alias("n"), F.sum("micros").alias("micros"))
    weeks = days.groupBy("user_id", C.week_start("day").alias("week_start")).agg(
        F.array_sort(F.collect_list(entry("day", last=["projects"]))).alias("days"), F.sum("n").alias("n"), F.sum("micros").alias("micros"))
    people = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("email").alias("user_email"))
    return weeks.join(people, "user_id").select(entry("user_id", "user_name", "user_email", "week_start", last=["days"]).alias("s")).select("s.*")


def user_timesheet_export(spark: SparkSession, source, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ``timesheets`` written as JSON lines, read back."""
    sheets = timesheets(as_tables(spark, source), as_of)
    path = os.path.join(output_dir(spark, out_dir, "user_timesheet_export"), "timesheets")
    write_json_lines(sheets, path)
    return spark.read.schema(sheets.schema).json(path)
