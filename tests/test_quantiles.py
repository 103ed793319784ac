"""Exact percentiles by binned selection equal a plain sort, including heavy ties and signs."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.operators.quantiles import exact_percentiles

PS = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


def _brute(rows):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        vs.sort()
        out[g] = (len(vs),) + tuple(vs[max(1, math.ceil(p * len(vs))) - 1] for p in PS.values())
    return out


def _run(spark, rows, max_window_values=0):
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_percentiles(df, ["g"], "v", PS, max_window_values=max_window_values)
    return {r.g: (r.n,) + tuple(r[k] for k in PS) for r in out.collect()}


def test_skewed_and_tied(spark):
    rnd = random.Random(1)
    rows = [("hot", float(rnd.choice([0, 0, 0, 1, 2, 3600, 86400]) + rnd.random() * 3)) for _ in range(5000)]
    rows += [("neg", -rnd.random() * 1e6) for _ in range(300)] + [("one", 42.0)]
    rows += [("ties", 7.0) for _ in range(50)]
    assert _run(spark, rows) == _brute(rows)
    assert _run(spark, rows, max_window_values=10**9) == _brute(rows)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.floats(-1e7, 1e7, allow_nan=False)), min_size=1, max_size=60))
def test_matches_sort(spark, rows):
    assert _run(spark, rows) == _brute(rows)
