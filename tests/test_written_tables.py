"""Tables that jobs write load again under their own schema and hold what the job decided."""

import glob
import os
from hourglass.plans import quality, tokens
from hourglass.sources import as_tables
from hourglass.sources.sinks import write_snapshot


def written(spark, folder, table):
    path, = glob.glob(os.path.join(folder, table, "snapshot-*"))
    return spark.read.parquet(path)


def test_redeemed_ledger_keeps_every_entry(spark, sf_dir, scratch_dir):
    outcomes = tokens.redeem_reset_tokens(spark, sf_dir, out_dir=scratch_dir)
    ledger, stored = written(spark, scratch_dir, "reset_tokens"), as_tables(spark, sf_dir).reset_tokens
    assert ledger.columns == stored.columns
    assert stored.select("id").exceptAll(ledger.select("id")).count() == 0
    assert ledger.select("id").distinct().count() == ledger.count()
    new = ledger.filter("is_used").count() - stored.filter("is_used").count()
    assert new == outcomes.filter("accepted").count() > 0


def test_cascade_delete_writes_the_rest(spark, sf_dir, scratch_dir):
    users = as_tables(spark, sf_dir).users
    gone = users.first().id
    removed = quality.cascade_delete(spark, sf_dir, user_ids=[gone], out_dir=scratch_dir)
    assert removed.filter("table_name = 'users'").count() == 1
    assert written(spark, scratch_dir, "users").count() == users.count() - 1
    assert written(spark, scratch_dir, "work_sessions").filter(f"user_id = {gone}").count() == 0


def test_seeded_statuses_are_stored(spark, sf_dir, scratch_dir):
    quality.seed_statuses(spark, sf_dir, names=("active", "paused"), out_dir=scratch_dir)
    assert {r.name for r in written(spark, scratch_dir, "statuses").collect()} == {"active", "inactive", "archived", "paused"}


def test_a_dominant_day_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, '2024-01-01', '2024-01-02') as day")
    # Small partitions would be merged before the write, which hides how rows were dealt.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_snapshot(rows, scratch_dir, ["day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(os.path.join(path, "day=2024-01-02", "*.parquet"))) > 1
    assert spark.read.parquet(path).count() == 20_000
