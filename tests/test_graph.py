"""Identity merge and rename chains against plain-Python graph walks."""

import datetime as dt
import random

from commitlake.operators import graph

T0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
COMMIT_SCHEMA = ("id string, repo string, commit_author struct<name: string, email: string, date: timestamp>, "
                 "renames array<struct<filename: string, status: string, previous_filename: string>>")


def _walk(edges, start):
    seen, cur, hops = {start}, start, 0
    while cur in edges:
        nxt = edges[cur]
        if nxt in seen:
            return None, hops
        seen.add(nxt)
        cur, hops = nxt, hops + 1
    return cur, hops


def test_rename_chains_with_cycles(spark):
    # made-up rename history: a chain, a two-cycle with a tail, a self-loop, and a path renamed twice
    renames = [("a", "b"), ("b", "c"), ("x", "y"), ("y", "z"), ("z", "y"), ("s", "s"), ("p", "q1"), ("p", "q2"),
               ("t", "x")]
    rows = []
    for i, (src, dst) in enumerate(renames):
        rows.append((f"c{i:02d}", "r", ("n", "e@x", T0 + dt.timedelta(days=i)),
                     [(dst, "renamed", src), (dst + "_other", "modified", None)]))
    df = spark.createDataFrame(rows, COMMIT_SCHEMA)
    got = {(r.path, r.final_path, r.hops) for r in graph.file_rename_chains(df).collect()}
    latest = {}
    for src, dst in renames:
        latest[src] = dst
    assert got == {(p, *_walk(latest, p)) for p in latest}


def test_rename_chains_random(spark):
    rnd = random.Random(5)
    nodes = [f"f{i}" for i in range(40)]
    renames = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    rows = [(f"c{i:03d}", "r", ("n", "e@x", T0 + dt.timedelta(hours=i)), [(d, "renamed", s)])
            for i, (s, d) in enumerate(renames)]
    df = spark.createDataFrame(rows, COMMIT_SCHEMA)
    latest = {}
    for s, d in renames:
        latest[s] = d
    got = {(r.path, r.final_path, r.hops) for r in graph.file_rename_chains(df).collect()}
    assert got == {(p, *_walk(latest, p)) for p in latest}


def test_identity_merge_matches_union_find(spark):
    rnd = random.Random(9)
    # made-up authors: emails sharing names link transitively; bot and empty names do not link
    uses = [(f"u{rnd.randint(0, 30)}@x.org", rnd.choice(["Ann", "Bo", "Cy", "Di", "Ed", "", "ci[bot]"]))
            for _ in range(60)]
    uses += [(" U1@X.org ", "Zed"), ("solo@x.org", None)]
    rows = [(f"c{i}", "r", (n, e, T0), []) for i, (e, n) in enumerate(uses)]
    df = spark.createDataFrame(rows, COMMIT_SCHEMA)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_name = {}
    for e, n in uses:
        key = e.strip().lower()
        find(key)
        n = n.strip() if n is not None else None
        if n and not n.endswith("[bot]"):
            by_name.setdefault(n, []).append(key)
    for keys in by_name.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for k in parent:
        comps.setdefault(find(k), []).append(k)
    expected = {k: (min(c), len(c)) for c in comps.values() for k in c}
    got = {r.email: (r.person, r.component_size) for r in graph.author_identity_merge(df).collect()}
    assert got == expected
