"""Physical plans: filters reach the scan, columns are pruned, no Python runs in the SQL-only jobs."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.operators.scan import stored_in_order
from hourglass.plans import history, listings
from hourglass.sources import as_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_page_is_a_top_k(spark, sf_dir):
    plan = _plan(listings.list_sessions(spark, sf_dir, page=2, page_size=50))
    assert "TakeOrderedAndProject" in plan


def test_whole_listing_is_numbered_without_a_single_partition_window(spark, sf_dir):
    lines = _plan(listings.list_sessions(spark, sf_dir)).splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only the totals of each partition reach a single task.
    assert gathered and all("HashAggregate(keys=[_part" in lines[i + 1] for i in gathered)


def test_a_sorted_copy_is_spread_over_partitions(spark, sf_dir):
    # Small partitions would be joined into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = as_tables(spark, sf_dir).work_sessions.select("id", "start_at")
        stored = stored_in_order(rows, [F.desc("start_at"), F.desc("id")])
        assert stored.select("_part").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_timesheets_shuffle_notes_once(spark, sf_dir):
    plan = _plan(history.timesheets(as_tables(spark, sf_dir)))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "hashpartitioning(user_id" in shuffles[0]
