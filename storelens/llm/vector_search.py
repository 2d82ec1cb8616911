"""Exact search for the vectors with the highest inner products, by vector approximation.

Vectors and queries are dealt into blocks, and every block of queries meets
every block of vectors in a task of its own. There, one-byte cells bound all
scores; exact vectors are read in the order of their bounds until no bound left
can reach the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
CELLS = 256


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product.

    Both tables have a long id and an array of longs, small enough that inner
    products fit a double exactly. Returns ``query_id``, ``rank`` (from 1),
    the id and ``score``; ties go to the smaller id, and a query with fewer
    partners gets all of them. Vectors meet queries of the same length only,
    and never those with their own id. Rows with a null id or vector, or a null
    component, take no part; a repeated id is a row each time.
    """
    usable = F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & (F.size("vector") > 0)
    points = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable)
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable)
    point_blocks, query_blocks = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (points, asked))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            "*",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(*[F.lit(n).cast("long") for n in (0, other_blocks - 1)])).alias(other),
        ).groupBy("length", "p", "q")

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        if not asked.num_rows or not points.num_rows:
            return schema.empty_table()
        ids, found, scores = search_block(*_arrays(asked), *_arrays(points), k)
        return pa.table([ids, found, scores], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), (id_col, pa.int64()), ("score", pa.int64())])
    best = dealt(asked, "q", query_blocks, "p", point_blocks).cogroup(dealt(points, "p", point_blocks, "q", query_blocks))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        best.applyInArrow(search, f"query_id long, {id_col} long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_col, "score")
    )


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), values.reshape(table.num_rows, -1)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and score of the ``k`` best partners of each query among ``vectors``."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // CELLS + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    middle = low + cells * width + (width - 1) / 2
    estimates = queries.astype(float) @ middle.T
    slack = np.abs(queries) @ ((width - 1) / 2)
    estimates[query_ids[:, None] == ids] = -np.inf
    found = []
    for query_id, query, estimate, off in zip(query_ids, queries, estimates, slack, strict=True):
        kth = np.partition(estimate, -k)[-k] if k < len(estimate) else -np.inf
        near = np.flatnonzero((estimate >= kth - 2 * off) & (estimate > -np.inf))
        near = near[np.argsort(-estimate[near], kind="stable")]
        scores = np.empty(0, np.int64)
        while len(scores) < len(near):
            if len(scores) >= k and estimate[near[len(scores)]] + off < np.partition(scores, -k)[-k]:
                break
            more = near[len(scores) : len(scores) + 2 * k]
            scores = np.append(scores, vectors[more] @ query)
        read = ids[near[: len(scores)]]
        best = np.lexsort((read, -scores))[:k]
        found.append((np.full(len(best), query_id), read[best], scores[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))
