"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks. For a block, every dimension gets a list of the
vectors sorted by that component. Queries read the lists from both ends, all
dimensions in step, and score each new vector in full. The sum of a query's
weights times the components last read bounds every vector not yet seen; the
query stops when its k-th best score is above that bound. The best k of each
block are then ranked together, so the result is exact.

Queries are dealt into blocks as well, and each pair of blocks is one group for
one task; memory depends on the block sizes alone.

Vectors that are null or hold null, NaN or infinite components take no part.
Shorter vectors count as padded with zeros. A query is compared with every row
but its own, also with other rows of the same id. Ties go to the smaller id. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.runtime import ship_package
from hourglass.sources.sinks import materialize

BLOCK = 8192
# Queries that read the lists of a block together; their scores are held at once.
QUERY_STEP = 256
FIRST_DEPTH = 32
# Pairs of blocks differ in size, so each core gets several partitions of them.
TASKS_PER_CORE = 8
FOUND = "query_id long, query_copy long, vec_id long, copy long, score long"


def fixed_point(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to an integer."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite


class SortedLists:
    """The rows of a block in the order in which its sorted lists show them."""

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        order = np.argsort(vectors, axis=0, kind="stable")
        places = np.empty_like(order)
        np.put_along_axis(places, order, np.arange(n)[:, None], axis=0)
        shown = np.minimum(places, n - 1 - places).min(axis=1, initial=n)
        self.vectors, self.sorted = vectors, np.take_along_axis(vectors, order, axis=0)
        self.rows = np.argsort(shown, kind="stable")
        self.shown = shown[self.rows]


def threshold_top_k(queries: np.ndarray, lists: SortedLists, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best ``k`` rows for each query; equal scores go to the earlier row.

    ``skip`` holds a row for each query that takes no part, or -1. Where fewer than
    ``k`` rows are left, the last scores are minus infinity.
    """
    n = len(lists.vectors)
    best, scores = np.full((len(queries), k), n), np.full((len(queries), k), -np.inf)
    active, depth, reached = np.arange(len(queries)), FIRST_DEPTH, 0
    while len(active):
        seen = n if depth >= n else int(np.searchsorted(lists.shown, depth))
        new = np.sort(lists.rows[reached:seen])
        found = queries[active] @ lists.vectors[new].T
        found[new == skip[active, None]] = -np.inf
        best[active], scores[active] = _first(np.hstack([best[active], np.broadcast_to(new, found.shape)]),
                                              np.hstack([scores[active], found]), k)
        if seen == n:
            break
        weights = queries[active]
        bound = np.maximum(weights, 0) @ lists.sorted[n - depth] + np.minimum(weights, 0) @ lists.sorted[depth - 1]
        active = active[scores[active, -1] <= bound]
        depth, reached = depth * 2, seen
    return best, scores


def _first(places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each line with their places, ties by place."""
    lowest = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    line, column = np.nonzero(scores >= lowest[:, None])
    places, scores = places[line, column], scores[line, column]
    order = np.lexsort((places, -scores, line))
    kept = order[np.arange(len(order)) - np.searchsorted(line, line) < k]
    return places[kept].reshape(-1, k), scores[kept].reshape(-1, k)


def _matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids (null as the largest), copies and components, ordered by id and copy."""
    ids = rows["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    copies, values = rows["copy"].to_numpy(), rows["v"].combine_chunks()
    out = np.zeros((len(ids), width))
    out[np.arange(width) < values.value_lengths().to_numpy()[:, None]] = values.flatten().to_numpy()
    order = np.lexsort((copies, ids))
    return ids[order], copies[order], out[order]


def _own_rows(q_ids: np.ndarray, q_copies: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Where each query stands among the rows of a block, or -1."""
    keys = np.dtype([("id", np.int64), ("copy", np.int64)])
    wanted, held = np.empty(len(q_ids), keys), np.empty(len(ids), keys)
    wanted["id"], wanted["copy"], held["id"], held["copy"] = q_ids, q_copies, ids, copies
    _, at_query, at_row = np.intersect1d(wanted, held, assume_unique=True, return_indices=True)
    own = np.full(len(q_ids), -1)
    own[at_query] = at_row
    return own


def _search(k: int):
    def run(rows: pa.Table) -> pa.Table:
        width = pc.max(pc.list_value_length(rows["v"])).as_py()
        q_ids, q_copies, q = _matrix(rows.filter(rows["as_query"]), width)
        ids, copies, v = _matrix(rows.filter(pc.invert(rows["as_query"])), width)
        own, columns = _own_rows(q_ids, q_copies, ids, copies), [[np.empty(0, np.int64)] for _ in range(5)]
        lists = SortedLists(v)
        for at in range(0, len(q) if len(v) else 0, QUERY_STEP):
            part = slice(at, at + QUERY_STEP)
            best, scores = threshold_top_k(q[part], lists, k, own[part])
            line, column = np.nonzero(scores > -np.inf)
            best = best[line, column]
            for out, values in zip(columns, (q_ids[part][line], q_copies[part][line], ids[best], copies[best],
                                             scores[line, column].astype(np.int64))):
                out.append(values)
        return pa.table([np.concatenate(c) for c in columns], ["query_id", "query_copy", "vec_id", "copy", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other rows for every row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``; scores are inner products of the
    components in fixed point.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    copies = Window.partitionBy("vec_id").orderBy("v")
    rows = materialize(vectors.filter(usable(F.col("embedding")))
                       .select("vec_id", fixed_point(F.col("embedding")).alias("v"), is_query.alias("is_query"))
                       .withColumn("copy", F.row_number().over(copies).cast("long")))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.coalesce(F.count_if("is_query"), F.lit(0))).first()
    vector_blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // BLOCK) or 1

    def dealt(part: DataFrame, as_query: bool, own: str, blocks: int, partner: str, partner_blocks: int) -> DataFrame:
        return part.select(
            "vec_id", "copy", "v", F.lit(as_query).alias("as_query"),
            F.pmod(F.xxhash64("vec_id", "copy"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(partner_blocks - 1))).alias(partner))

    pair = ["query_block", "vector_block"]
    pairs = dealt(rows.filter("is_query"), True, "query_block", query_blocks, "vector_block", vector_blocks).unionByName(
        dealt(rows, False, "vector_block", vector_blocks, "query_block", query_blocks))
    tasks = min(query_blocks * vector_blocks, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    found = pairs.repartition(tasks, *pair).groupBy(*pair).applyInArrow(_search(k), FOUND)
    ranks = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id", "copy")
    return (found.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.nullif("vec_id", F.lit(np.iinfo(np.int64).max)).alias("vec_id"), "score"))
