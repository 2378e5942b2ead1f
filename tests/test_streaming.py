"""Streaming jobs equal their batch counterparts, whatever the micro-batch split, and survive restarts."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from oracle import _key, rows_of

LOGS = ["session_commands", "login_attempts", "api_requests"]


def split_source(src: str, parts: int, only_first: int | None = None, into: str | None = None) -> str:
    """A copy of ``src`` whose logs are folders of ``parts`` files in arrival order."""
    out = into or tempfile.mkdtemp(prefix="hourglass-split-")
    for name in os.listdir(src):
        link = os.path.join(out, name)
        if name.endswith(".parquet") and not os.path.exists(link):
            os.symlink(os.path.join(src, name), link)
    for log in LOGS:
        table = pq.read_table(os.path.join(src, f"{log}.parquet"))
        folder = os.path.join(out, log)
        os.makedirs(folder, exist_ok=True)
        n = table.num_rows
        for i in range(parts if only_first is None else only_first):
            path = os.path.join(folder, f"part-{i:04d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
                os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return out


def files_under(folder: str) -> dict[str, int]:
    """Data files and when they were written."""
    found = (os.path.join(root, n) for root, _, names in os.walk(folder) for n in names if n.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def same(a, b):
    ra = sorted(rows_of(a)[1], key=_key)
    rb = sorted(rows_of(b)[1], key=_key)
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.fixture(scope="module")
def split(sf_dir):
    return split_source(sf_dir, 4)


def test_a_view_computes_its_new_value_once(spark, scratch_dir):
    from pyspark.sql import types as T
    from hourglass.streaming.views import KeyedView
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    view, computed = KeyedView(spark, scratch_dir, ["k"], schema), spark.sparkContext.accumulator(0)

    def seen(v):
        computed.add(1)
        return v
    for batch, keys in enumerate([range(6), range(3, 9)]):
        rows = spark.createDataFrame([(k, k * 10) for k in keys], schema)
        view.update(rows.withColumn("v", F.udf(seen, "long")("v")), batch)
        assert sorted(map(tuple, view.current().collect())) == [(k, k * 10) for k in keys]
    assert computed.value == 12
