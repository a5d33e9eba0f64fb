"""Exact search for the highest inner products, with a pivot table to rule candidates out."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
PIVOTS = 16
# Rows of a block of candidates and of one of queries; a task compares one of each at a time.
CANDIDATES, QUERIES = 4_096, 1_024
# Candidates that are scored at once before the search checks whether it can stop.
STEP = 256


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def best_in_block(q_ids: np.ndarray, q: np.ndarray, x_ids: np.ndarray, x: np.ndarray, top: int = TOP) -> list[tuple]:
    """(query_id, vec_id, score) of the ``top`` highest inner products of each query with ``x``.

    The distances of all vectors to a few pivots are known beforehand. By the triangle
    inequality, a query q and a vector x lie at least |d(q, p) - d(x, p)| apart, for every pivot
    p, and the largest of these bounds limits their product: 2 qx = |q|^2 + |x|^2 - |q - x|^2.
    Vectors are scored in the order of that limit, until it falls below the worst of the
    ``top`` scores found. Whole numbers up to 2**53 are exact here, and larger ones are
    multiplied as integers.
    """
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * x.shape[1] < 2**53
    qf, xf = q.astype(np.float64), x.astype(np.float64)
    pivots = xf[np.linspace(0, len(xf) - 1, min(PIVOTS, len(xf))).astype(int)]
    q_norm, x_norm = (qf**2).sum(axis=1), (xf**2).sum(axis=1)
    to_pivots = lambda v, norm: np.sqrt(np.maximum(norm[:, None] - 2 * v @ pivots.T + (pivots**2).sum(axis=1)[None, :], 0))
    q_table, x_table = to_pivots(qf, q_norm), to_pivots(xf, x_norm)
    found = []
    for i in range(len(q)):
        apart = np.abs(x_table - q_table[i]).max(axis=1)
        # The margin covers the rounding of distances.
        limit = (q_norm[i] + x_norm - apart**2) / 2 + 1e-6 * (q_norm[i] + x_norm) + 1
        limit[x_ids == q_ids[i]] = -np.inf
        order = np.argsort(-limit, kind="stable")
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            part = order[at : at + STEP]
            part = part[x_ids[part] != q_ids[i]]
            if not len(part) or len(scores) == top and limit[part[0]] < scores[-1]:
                break
            new = (xf[part] @ qf[i]).astype(np.int64) if exact else x[part] @ q[i]
            ids, scores = np.concatenate([ids, x_ids[part]]), np.concatenate([scores, new])
            best = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[best], scores[best]
        found.extend(zip([int(q_ids[i])] * len(ids), ids.tolist(), scores.tolist(), strict=True))
    return found


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` vectors by inner product.

    ``vectors`` and ``queries`` have (vec_id, embedding). Components become floor(256 * x),
    and a query isn't compared with rows of its own id. Equal scores go by the smaller id.
    Both sides are cut into blocks, and every pair of blocks is searched on its own; only the
    best few rows leave a task. Vectors that are null or empty, or hold a null, an infinity or
    a NaN take no part, and vectors of different lengths aren't compared. Repeated rows count once.
    """

    def whole(df: DataFrame) -> DataFrame:
        usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
        parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
        return df.where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).select("vec_id", parts.alias("parts")).distinct()

    vectors, queries = whole(vectors), whole(queries)
    n_x, n_q = (max(1, math.ceil(df.count() / rows)) for df, rows in ((vectors, CANDIDATES), (queries, QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select("vec_id", "parts", block(n_x).alias("x"), every(n_q).alias("q"), F.lit(False).alias("asks")).union(
        queries.select("vec_id", "parts", every(n_x).alias("x"), block(n_q).alias("q"), F.lit(True).alias("asks"))
    )

    def search(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        asks = table["asks"].to_numpy()
        q, x = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        if len(q) and len(x):
            found = best_in_block(q["vec_id"].to_numpy(), _vectors(q["parts"]), x["vec_id"].to_numpy(), _vectors(x["parts"]), top)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = rows.withColumn("width", F.size("parts")).groupBy("x", "q", "width").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_embeddings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
