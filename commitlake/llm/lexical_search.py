"""Ranked lexical search of a corpus for a set of query texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm.texts import as_array, documents, slices, words
from commitlake.operators.lineage import stored
from commitlake.sources.tables import read_table

ITEMS = 4096  # query texts searched for in one pass over the corpus
BITS = 62  # terms in one word of a presence mask
FIRST_LOOK = 256  # documents scored at first; twice as many each time after
# A-Z in lower case, and a blank for every ASCII character that is neither letter nor digit
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def separated(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case (A-Z only) and nothing but blanks between them."""
    _, ends, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    part = memoryview(data)[ends[0]:ends[-1]].tobytes().translate(FOLDED)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(part)])


def item_terms(texts: list[str]) -> list[list[str]]:
    """Distinct terms of each text."""
    return [sorted(set(t.split())) for t in separated(pa.array(texts, pa.string())).to_pylist()]


def term_counts(docs: DataFrame, vocabulary: list[str], doc_id: str, text: str) -> DataFrame:
    """Per document: id, n (all its terms, with repeats), the numbers of the vocabulary's terms in it, and their counts."""

    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        known, out = pa.array(vocabulary, pa.string()), []
        for part in slices(as_array(texts)):
            distinct, at, n = words(separated(part))
            number = pc.fill_null(pc.index_in(distinct.cast(pa.string()), known), -1).to_numpy(zero_copy_only=False)[at]
            row = np.repeat(np.arange(len(part)), n)[number >= 0]
            held, times = np.unique(row * len(known) + number[number >= 0], return_counts=True)
            ends = np.searchsorted(held, np.arange(len(part) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (held % max(len(known), 1), times)]
            out.append(pa.StructArray.from_arrays([pa.array(n), *lists], ["n", "terms", "counts"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), count(text).alias("c")).select("doc_id", "c.*")


class Postings:
    """The documents of one block that hold each term, with the term's share of their scores."""

    def __init__(self, block: pa.RecordBatch, weights: np.ndarray, corpus_docs: int, corpus_terms: int):
        self.ids, n, terms, counts = (block.column(c) for c in ("doc_id", "n", "terms", "counts"))
        self.ids = self.ids.to_numpy(zero_copy_only=False)
        length = 10 + 90 * n.to_numpy(zero_copy_only=False) * corpus_docs // max(corpus_terms, 1)
        row = pc.list_parent_indices(terms).to_numpy(zero_copy_only=False)
        term, tf = (pc.list_flatten(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (terms, counts))
        score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
        order = np.argsort(term, kind="stable")
        self.row, self.score = row[order], score[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term, score)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[term], self.ends[term + 1])
        return self.row[own], self.score[own]

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with any of the terms, sorted by descending bound of their presence mask.

        Documents that hold the same of the terms form a group, and share a
        bound: the sum of those terms' greatest scores.  Returns the groups'
        bounds, where each group ends, and the documents group by group.
        """
        group, bounds = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for some in batched(terms, BITS):
            mask = np.zeros(len(self.ids), np.int64)
            for bit, term in enumerate(some):
                mask[self.of(term)[0]] |= 1 << bit
            kinds, kind = np.unique(mask, return_inverse=True)
            present = kinds[:, None] >> np.arange(len(some)) & 1
            both, group = np.unique(group * len(kinds) + kind, return_inverse=True)
            bounds = bounds[both // len(kinds)] + (present @ self.most[list(some)])[both % len(kinds)]
        order = np.argsort(-bounds, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return bounds[order], np.cumsum(np.bincount(group, minlength=len(bounds))[order]), np.argsort(rank[group], kind="stable")

    def best(self, terms: np.ndarray, k: int, held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) among ``held`` and this block's documents; ties go to the smaller id.

        Groups are scored from the highest bound down, until the next bound is
        below the k-th best score.
        """
        bounds, ends, docs = self.masks(terms)
        look, done = FIRST_LOOK, 0
        while done < len(bounds) and bounds[done] > 0 and (len(held[0]) < k or bounds[done] >= held[0][-1]):
            start = ends[done - 1] if done else 0
            stop = min(int(np.searchsorted(ends, start + look)), len(bounds) - 1, int(np.searchsorted(-bounds, 0)) - 1)
            some = np.sort(docs[start:ends[stop]])
            total = np.zeros(len(some), np.int64)
            for term in terms:
                row, score = self.of(term)
                if len(row):
                    at = np.minimum(np.searchsorted(row, some), len(row) - 1)
                    total += np.where(row[at] == some, score[at], 0)
            found = total > 0
            scores, ids = np.append(held[0], total[found]), np.append(held[1], self.ids[some[found]])
            first = np.lexsort((ids, -scores))[:k]
            held, done, look = (scores[first], ids[first]), stop + 1, look * 2
        return held


def search(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  With N documents that have terms, L terms in all and df documents
    that hold a term, its weight w is floor(1000 ln((2N + 2) / (2 df + 1))).
    A document of n terms scores, for each of the item's terms that it holds tf
    times, w * (10^9 tf div (1000 tf + 8 m)), where m = 10 + 90 n N div L.

    The items are a stated set of queries, taken in blocks of bounded size with
    one pass over the documents each.  That pass keeps only counts of the
    items' terms.  Within a task, an item's documents are grouped by the set of
    terms they hold, and groups that cannot reach the best found are not scored.

    Rows that share an item_id are one item, with the terms of all; items and
    documents without an id are not returned, though such documents count in
    the statistics.  Null texts have no terms.  Documents score above 0 only.
    Rows that repeat a doc_id are documents each.  Returns item_id, rank (from
    1; equal scores by smaller doc_id), doc_id and score.
    """
    rows = items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.sort_array(F.collect_list(item_text))).alias("text"))
    found = [search_block([tuple(r) for r in block], docs, k, doc_id, text) for block in batched(rows.toLocalIterator(), ITEMS)]
    out = found[0] if found else docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for more in found[1:]:
        out = out.union(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_block(items: list[tuple[int, str]], docs: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """The best documents of every task for each of the items: item_id, doc_id, score."""
    terms = item_terms([t for _, t in items])
    vocabulary = sorted(set().union(*terms))
    number = {t: i for i, t in enumerate(vocabulary)}
    counts = stored(term_counts(docs, vocabulary, doc_id, text), "lexical-search")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # the items' terms at most
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    wanted = [(i, np.array([number[t] for t in own if weights[number[t]] > 0 and number[t] in holding], np.int64))
              for (i, _), own in zip(items, terms)]

    def score(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in wanted}
        for block in blocks:
            postings = Postings(block, weights, n_docs, n_terms)
            best = {item: postings.best(own, k, best[item]) for item, own in wanted}
        sizes = [len(scores) for scores, _ in best.values()]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.fromiter(best, np.int64, len(best)), sizes)),
            pa.array(np.concatenate([ids for _, ids in best.values()])),
            pa.array(np.concatenate([scores for scores, _ in best.values()]))], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null").mapInArrow(score, "item_id long, doc_id long, score long")


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return search(read_table(spark, data_dir, "benchmark"), documents(spark, data_dir))
