"""Top-k per group equals a plain sort per group, also with one huge group."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlake.operators.topk import top_k_per_group


def _brute(rows, k):
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((v, i))
    out = set()
    for g, vs in groups.items():
        for rank, (v, i) in enumerate(sorted(vs, key=lambda x: (-x[0], x[1]))[:k], start=1):
            out.add((g, rank, v, i))
    return out


def test_skewed_group(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)] + [(f"g{i % 7}", rnd.randint(0, 50), i)
                                                                      for i in range(3000, 3100)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], 5)
    assert {tuple(r) for r in got.select("g", "rank", "v", "i").collect()} == _brute(rows, 5)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Exchange") < plan.rindex("WindowGroupLimit")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5)), max_size=40), st.integers(1, 4))
def test_matches_sort(spark, pairs, k):
    rows = [(g, v, i) for i, (g, v) in enumerate(pairs)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i").asc()], k)
    assert {tuple(r) for r in got.select("g", "rank", "v", "i").collect()} == _brute(rows, k)
