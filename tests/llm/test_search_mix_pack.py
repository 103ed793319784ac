"""Top-k search, source mixing and sequence packing on small made-up tables."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commitlake.llm import mixing, packing, topk_search


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.0, 0.1, -0.3, 0.5]) for _ in range(6)]) for i in range(60)]
    rows += [(60, None), (61, [float("nan")] * 6), (62, [None, 1.0]), (63, [0.5]), (64, [1e6] * 6)]
    got = defaultdict(list)
    found = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=7)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    ints = {i: np.pad(np.floor(64 * np.array(v, np.float32).astype(float)).astype(int), (0, 6 - len(v))) for i, v in rows if i not in (60, 61, 62)}
    for q in (0, 20, 40):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in best]
    assert set(got) == {0, 20, 40}


def test_targets_reshare_what_is_cut():
    assert mixing.targets([10, 100, 100, 0], [5, 2, 1, 5], 210) == [20, 126 + 2 / 3, 63 + 1 / 3, 0]


def test_mix_reaches_targets_in_whole_copies(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * min(2000, int(rng.paretovariate(1)*20)), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(9000)]
                                 + [(9000, None, "a", 1), (9001, "", "b", 1)], "doc_id long, text string, source string, copies int")
    rows = mixing.copies(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.copies(docs).collect()))
    taken = defaultdict(int)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.target] += r.taken
    assert all(abs(words - target) <= 0.01 * target for target, words in taken.items() if target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_search_empties_a_bin_that_greedy_packing_opens():
    sizes = np.array([6, 5, 4, 3, 2])
    start = [[0, 2], [1, 3], [4]]  # fills 10, 8 and 2 of 10
    assert sorted(int(sizes[b].sum()) for b in packing.swap_search(start, sizes, 10)) == [10, 10]


def test_packing_is_a_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD don't", None, "", "déjà vu  x\n\ny", "one two " * 3000, "a", "a", "<|endoftext|> ok", "A<|endoftext|>B <|ENDOFTEXT|>",
             "a,b. c.d,e! é, 's.' x'. 3.14, ß;\u0301 q?\u0301 (a.) b.<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed(packing.pieces(docs, path)).collect()
    tokenizer = Tokenizer.from_file(path)
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (s, len(ids[s:s + 4096]), crc32(ids[s:s + 4096])) for s in range(0, len(ids), 4096)]
    assert len(filled) == -(-sum(filled.values()) // 4096) and max(filled.values()) <= 4096


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == 0
    assert packing.packed(packing.pieces(docs, packing.default_tokenizer())).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.top_k(none, F.col("vec_id") == 0).count() == 0
