"""Exact top-k search by inner product, from sorted lists without random access.

For every dimension the vectors of a block stand in a list, sorted by their
component. Reading all lists to the same depth bounds every score from both
sides: a component already read counts as it is, an unread one lies between the
value at the reading depth and the end of the list. Once no vector outside the
leading candidates can reach the k-th lower bound, reading stops, and the exact
scores of the candidates are worked out. All queries of a block read together,
so each depth is a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VECTORS, _QUERIES = 4096, 1024
#: Shares of a list after which the bounds are compared. With many dimensions of equal weight the bounds close late.
_DEPTHS = (0.85, 0.93, 1.0)
#: Reading stops once this many candidates for each wanted vector are left; their exact scores decide.
_CANDIDATES = 32
_RESULT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = lambda v: v.cast("double")
    sound = F.forall(vector, lambda v: F.coalesce(F.abs(x(v)) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda v: F.floor(x(v) * scale)))


def bounds(queries: np.ndarray, vectors: np.ndarray, columns: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every score after ``depth`` entries of every list.

    ``columns`` holds each dimension's components in ascending order. A positive
    query component reads its list from the top, a negative one from the bottom.
    """
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = columns[-depth], columns[depth - 1]
    upper = plus @ np.maximum(vectors, high).T + minus @ np.minimum(vectors, low).T
    lower = (plus @ np.where(vectors >= high, vectors, columns[0]).T
             + minus @ np.where(vectors <= low, vectors, columns[-1]).T)
    return lower, upper


def top_in_block(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, equal scores by smaller id."""
    as_float, columns = vectors.astype(float), np.sort(vectors.astype(float), axis=0)
    out, waiting = [], np.arange(len(queries))
    for share in _DEPTHS:
        lower, upper = bounds(queries[waiting].astype(float), as_float, columns, max(1, int(len(vectors) * share)))
        own = query_ids[waiting][:, None] == vec_ids[None, :]
        lower[own], upper[own] = -np.inf, -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k] if len(vectors) >= k else np.full(len(waiting), -np.inf)
        possible = (upper >= kth[:, None]) & ~own
        closed = (possible.sum(axis=1) <= _CANDIDATES * k) | (share == 1)
        for q, row in zip(waiting[closed], possible[closed]):
            left = np.flatnonzero(row)
            scores = vectors[left] @ queries[q]
            best = np.lexsort((vec_ids[left], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": vec_ids[left][best], "score": scores[best]}))
        waiting = waiting[~closed]
        if not len(waiting):
            break
    return pd.concat(out, ignore_index=True)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query row.

    Queries are the rows where ``is_query`` holds; candidates are all other rows
    for each of them. Queries and vectors meet in blocks of bounded size, and
    only ``k`` rows per query leave a block. Shorter vectors count as ending in
    zeros; unsound vectors (see ``quantised``) take no part. Returns ``query_id,
    rank, vec_id, score``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), is_query.alias("asks"), quantised(F.col(vector_col)).alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull())
    n, m = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, chunks = max(1, -(-n // _VECTORS)), max(1, -(-m // _QUERIES))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    known = rows.withColumn("block", dealt(blocks, 0)).withColumn("chunk", every(chunks)).withColumn("asks", F.lit(False))
    asking = rows.where("asks").withColumn("chunk", dealt(chunks, 1)).withColumn("block", every(blocks))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = max(1, int(group["v"].map(len).max()))
        ask = group["asks"].to_numpy(bool)
        if not ask.any() or ask.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, matrix = group["id"].to_numpy(), _matrix(group["v"], width)
        return top_in_block(ids[ask], matrix[ask], ids[~ask], matrix[~ask], k)

    found = known.unionByName(asking).groupBy("block", "chunk").applyInPandas(search, _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
