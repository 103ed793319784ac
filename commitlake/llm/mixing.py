"""Mixing sources to target weights with whole copies of documents."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.texts import documents
from commitlake.operators.lineage import stored

GROUP_ROWS = 2_000  # documents rounded together
FAN_IN = 64  # groups whose leftovers are combined at a time
MOST_COPIES = 2


def n_words(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tie(doc_id: str, text: str) -> Column:
    """Hash of a row's id and text: deals rows into groups and orders equal sizes."""
    return F.xxhash64(F.col(doc_id), F.col(text)).alias("tie")


def targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_COPIES) -> list[float]:
    """``total`` shared by weight, no share above ``most`` times its size; what is cut goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        each = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] >= most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else each * weights[i]
        total -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def pivot(size: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rounds the inclusion probabilities to 0 or 1, but for one that may stay between.

    Pivotal rounding in words: of two documents still open, one gives the other
    as many expected words as it takes to bring one of them to 0 or 1.  The
    direction is drawn so that each document keeps its probability, and the
    expected words of both together never change.
    """
    p, draws = p.astype(float).copy(), rng.random(len(p))
    held = -1
    for i in np.flatnonzero((p > 0) & (p < 1)):
        if held < 0:
            held = i
            continue
        up = min((1 - p[held]) * size[held], p[i] * size[i])  # words that the held document can gain
        down = min(p[held] * size[held], (1 - p[i]) * size[i])
        moved = up if draws[i] * (up + down) < down else -down
        for j, words in ((held, moved), (i, -moved)):
            p[j] += words / size[j]
            if min(p[j], 1 - p[j]) * size[j] < 1e-6:
                p[j] = round(p[j])
        if 0 < p[i] < 1:
            held = i
        elif not 0 < p[held] < 1:
            held = -1
    return p


def rounded(rows: DataFrame, level: int, seed: int) -> DataFrame:
    """One pass of ``pivot`` over every (source_no, part): largest documents first, so a small one is left over."""

    def each(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "tie"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng([seed, level, int(keys[0]), int(keys[1])])
        group["p"] = pivot(group["size"].to_numpy(), group["p"].to_numpy(), rng)
        return group

    return rows.groupBy("source_no", "part").applyInPandas(each, rows.schema)


def copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, doc_id: str = "doc_id",
           text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """How often the mix takes each document, so that each source reaches its target number of words.

    Sources in code-point order, null last, get ``weights`` in turn, and share
    ``share`` times all words; none gets more than twice its own.  A document's
    expected copies are its source's target over its size.  The whole part is
    taken; pivotal rounding settles the rest within groups of bounded size, and
    the one document that each group leaves open goes up a tree until one per
    source remains, which is rounded to the nearer side.  So a source misses
    its target by less than one document.  The driver sees one row per source.

    Documents without words are left out (0 copies).  Draws depend on the data
    and ``seed`` alone, so reruns agree.  Rows that repeat an id are documents
    of their own.  Returns doc_id, size, source_size, target, taken (words),
    copies and tie, a hash of id and text.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(text).alias("size"),
                              tie(doc_id, text)), "mixing")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in sources]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes))
    parts = [max(1, math.ceil(r["n"] / GROUP_ROWS)) for r in sources]
    table = docs.sparkSession.createDataFrame(
        [(r["source"], i, s, t, n) for i, (r, s, t, n) in enumerate(zip(sources, sizes, target, parts))],
        "of string, source_no int, source_size long, target double, parts int")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")))
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = rows.select("doc_id", "size", "source_no", "source_size", "target", "tie",
                       F.pmod("tie", F.col("parts")).cast("long").alias("part"),
                       F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("p"))
    settled, level, most = [], 0, max(parts, default=1)
    while True:
        done = stored(rounded(rows, level, seed), "mixing")
        settled.append(done.where("p in (0, 1)"))
        rows = done.where("p not in (0, 1)").withColumn("part", F.floor(F.col("part") / FAN_IN))
        if most == 1:
            break
        level, most = level + 1, math.ceil(most / FAN_IN)
    out = rows.withColumn("p", F.round("p"))
    for s in settled:
        out = out.unionByName(s)
    n = (F.col("whole") + F.col("p")).cast("long")
    return out.select("doc_id", "size", "source_size", "target", (n * F.col("size")).alias("taken"), n.alias("copies"),
                      "tie")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with every row repeated as often as ``copies`` takes it; rows equal in id and text alike."""
    taken = copies(docs, doc_id=doc_id, text=text, source=source)
    taken = taken.groupBy("tie").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"), tie(doc_id, text)).join(taken, "tie")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed at 5 : 2 : 1, to one and a half times its words."""
    return copies(documents(spark, data_dir)).drop("copies", "tie")
