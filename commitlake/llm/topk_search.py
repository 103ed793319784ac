"""Exact top-k search by inner product, term at a time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.sources.tables import read_table

QUERY_BLOCK, VECTOR_BLOCK = 4096, 16384
TOGETHER = 8  # queries whose dense score arrays are filled together, so that they stay in the cache


def postings(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per term (component number): the rows that have it, and their weights."""
    row = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
    term = np.concatenate([np.arange(len(v)) for v in vectors])
    weight = np.concatenate(vectors)
    some = weight != 0
    row, term, weight = row[some], term[some], weight[some]
    order = np.argsort(term, kind="stable")
    cuts = np.flatnonzero(np.diff(term[order])) + 1
    return {int(term[part[0]]): (row[part], weight[part]) for part in np.split(order, cuts) if len(part)}


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query of one block.

    Each term of the queries scatters its postings, weighted, into one dense
    score array per query.  Selection is by score, then smaller id.
    """
    queries, vectors = queries.sort_values("id"), vectors.sort_values("id")
    ids, n = vectors["id"].to_numpy(np.int64), len(vectors)
    index = postings(vectors["v"].to_list())
    largest = [max((float(np.abs(v).max()) * math.sqrt(len(v)) for v in side["v"] if len(v)), default=0.0) for side in (queries, vectors)]
    kind = np.int32 if largest[0] * largest[1] < 2**31 else np.int64
    for term, (at, w) in index.items():
        if len(at) * 4 > n:  # common terms get a weight for every row, as adding zeros is cheaper than scattering
            full = np.zeros(n, kind)
            full[at] = w
            index[term] = None, full
        else:
            index[term] = at, w.astype(kind)
    out = []
    for start in range(0, len(queries), TOGETHER):
        some = queries.iloc[start:start + TOGETHER]
        own = some["id"].to_numpy(np.int64)
        scores, product = np.zeros((len(some), n), kind), np.empty((len(some), n), kind)
        for term, (rows, weights) in postings(some["v"].to_list()).items():
            if term in index:
                at, w = index[term]
                if at is None:
                    each = np.zeros((len(some), 1), kind)
                    each[rows, 0] = weights
                    scores += np.multiply(each, w, out=product)
                else:
                    scores[np.ix_(rows, at)] += weights[:, None].astype(kind) * w
        others = ids[None, :] != own[:, None]
        for q in range(len(some)):
            kept = np.flatnonzero(others[q])
            s = scores[q, kept]
            if len(s) > k:
                least = np.partition(s, len(s) - k)[len(s) - k]
                above, ties = np.flatnonzero(s > least), np.flatnonzero(s == least)
                pick = np.concatenate([above, ties[:k - len(above)]])
                kept, s = kept[pick], s[pick]
            out.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[kept], "score": s}))
    return pd.concat(out)


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64, vec_id: str = "vec_id",
          embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, by exhaustive search.

    Components count as floor(scale * x).  Every query is compared with every
    other row, in blocks of bounded size: one task scores one block of queries
    against one block of vectors, and the blocks' winners are merged.  Ties go
    to the smaller id.  Vectors that are null, or hold a null or non-finite
    component, take no part; shorter vectors lack the last terms; fewer than k
    candidates are all returned.  Rows that repeat an id are candidates each,
    but never for their own id.  Returns query_id, rank (from 1), vec_id, score.
    """
    x = F.col(embedding)
    whole = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = vectors.where(x.isNotNull() & whole & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.transform(x, lambda e: F.floor(e.cast("double") * scale)).alias("v"),
        is_query.alias("is_query"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    n_blocks, q_blocks = math.ceil(n / VECTOR_BLOCK) or 1, math.ceil(n_queries / QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    queries = dealt(rows.where("is_query"), "qb", q_blocks, "vb", n_blocks).groupBy("qb", "vb")
    candidates = dealt(rows, "vb", n_blocks, "qb", q_blocks).groupBy("qb", "vb")

    def score(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_block(q, v, k)

    found = queries.cogroup(candidates).applyInPandas(score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
