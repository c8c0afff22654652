"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension is a list of the candidates sorted by what they add to a query's
score.  The lists are read from their best end, all to the same depth.  A value
not yet read adds at most what stands at that depth and at least what stands at
the list's far end, which bounds every candidate's score from above and below.
A query is done when no candidate outside its best ``k`` lower bounds can reach
them; the few that still could get their final scores.

Reading lists to a depth replaces unread values by the value at that depth, so
the bounds of a block of queries and a block of candidates are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from keelson.llm.staging import prepare
from keelson.sources.tables import read_table

SCALE = 64
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16_384
DEPTHS = (0.7, 0.9)  # shares of the lists read before each look at the bounds


def _bounds(queries: np.ndarray, rows: np.ndarray, ordered: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after reading every list to ``depth``."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)  # lists read from the top, from the bottom
    top, bottom = ordered[-depth], ordered[depth - 1]
    upper = np.maximum(rows, top) @ up.T + np.minimum(rows, bottom) @ down.T
    lower = np.where(rows >= top, rows, ordered[0]) @ up.T + np.where(rows <= bottom, rows, ordered[-1]) @ down.T
    return lower, upper


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its id and the ids and scores of its best ``k`` rows of the
    block, the query itself left out; ties go to the smaller id."""
    count = len(ids)
    waiting = np.arange(len(query_ids))
    ordered = np.sort(rows, axis=0)
    for depth in (*(int(count * x) for x in DEPTHS), count):
        if not len(waiting) or depth < 1:
            continue
        lower, upper = (x.T for x in _bounds(queries[waiting], rows, ordered, depth))
        own = query_ids[waiting, None] == ids[None, :]
        lower[own], upper[own] = -np.inf, -np.inf
        # The k-th lower bound: candidates whose upper bound is less are out.
        least = np.partition(lower, -k, axis=1)[:, -k] if count > k else np.full(len(waiting), -np.inf)
        could = (upper >= least[:, None]) & ~own
        done = (could.sum(axis=1) <= max(8 * k, count // 20)) | (depth == count)
        for q, some in zip(waiting[done], could[done]):
            left = np.flatnonzero(some)
            scores = rows[left] @ queries[q]
            first = np.lexsort((ids[left], -scores))[:k]
            yield int(query_ids[q]), ids[left][first], scores[first]
        waiting = waiting[~done]


def top_k(vectors: DataFrame, every: int, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose id is divisible by
    ``every`` are the queries and all other rows their candidates.  Components
    x count as floor(scale * x); sums must stay below 2 ** 53.  Vectors that are
    NULL or hold NULL, NaN or infinite components take no part; vectors of
    different length are never compared.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller ``vec_id``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), whole.alias("v"))
    is_query = F.col("vec_id") % every == 0
    counts = sound.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    query_blocks = max(1, -(-counts["queries"] // QUERY_BLOCK))
    row_blocks = max(1, -(-counts["rows"] // CANDIDATE_BLOCK))

    # Each pair of a query block and a candidate block is one group.
    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = [F.size("v").alias("length"), "query_block", "row_block"]
    queries = dealt(sound.where(is_query), "query_block", query_blocks, "row_block", row_blocks)
    rows = dealt(sound, "row_block", row_blocks, "query_block", query_blocks)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table["v"].combine_chunks()
        order = np.argsort(ids := table["vec_id"].to_numpy(), kind="stable")
        return ids[order], lists.flatten().to_numpy().reshape(len(ids), -1)[order]

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not asked.num_rows or not given.num_rows:
            return schema.empty_table()
        found = list(best_of_block(*matrix(asked), *matrix(given), k))
        return pa.table([np.repeat([q for q, *_ in found], [len(x) for _, x, _ in found]).astype(np.int64),
                         np.concatenate([x for _, x, _ in found]),
                         np.concatenate([x for *_, x in found]).astype(np.int64)], schema=schema)

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return top_k(read_table(prepare(spark), data_dir, "embeddings"), every=20, k=20)
