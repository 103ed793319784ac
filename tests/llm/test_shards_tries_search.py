"""Sharding, the conversation trie and lexical search on small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

from commitlake.llm import conversation_trie, lexical_search, sharding
from commitlake.llm.radix_tree import Node

SCHEMA = "doc_id long, text string, source string"


def test_shards_hold_near_equal_bytes_and_places_have_no_gap(spark, scratch):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randrange(400), "a") for i in range(3000)] + [(None, None, "b"), (None, "x", None), (5, "x", "b"), (5, "x", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.sharded(docs, f"{scratch}/maps", 8).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t, _ in rows)
    bytes_, places = defaultdict(int), defaultdict(list)
    for r in got:
        bytes_[r.shard] += r.size
        places[r.shard].append(r.place)
    assert set(bytes_) == set(range(8)) and max(bytes_.values()) - min(bytes_.values()) <= 808
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_new_shard_takes_slots_from_others_and_earlier_maps_stay(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 90), "a") for i in range(2000)], SCHEMA)
    before = {r.doc_id: r for r in sharding.sharded(docs, f"{scratch}/maps", 4).collect()}
    after = {r.doc_id: r for r in sharding.sharded(docs, f"{scratch}/maps", 5).collect()}
    moved = [i for i in before if before[i].shard != after[i].shard]
    assert 0.19 < sum(after[i].size for i in moved) / sum(r.size for r in after.values()) < 0.21
    assert sum(after[i].shard == 4 for i in moved) > 0.95 * len(moved) and after[0].map_version == 1
    again = {r.doc_id: r.shard for r in sharding.sharded(docs, f"{scratch}/maps", 3).collect()}
    assert set(again.values()) == {0, 1, 2}
    versions = spark.read.parquet(f"{scratch}/maps").groupBy("version").count().collect()
    assert sorted(map(tuple, versions)) == [(v, sharding.SLOTS) for v in range(3)]


def test_one_text_larger_than_a_share_stays_whole(spark, scratch):
    docs = spark.createDataFrame([(0, "x" * 100_000, "a"), (1, "y", "a"), (2, "z", "a")], SCHEMA)
    assert len({r.shard for r in sharding.sharded(docs, scratch, 3).collect()}) == 3
    assert sharding.sharded(docs.limit(0), f"{scratch}/none", 3).count() == 0


def test_radix_tree_finds_every_key():
    rng = random.Random(5)
    keys = {bytes(rng.randrange(n) for _ in range(rng.randrange(6))) for n in (2, 30, 256) for _ in range(3000)}
    root = Node()
    for key in rng.sample(sorted(keys), len(keys)):
        root.insert(key).value = key
    assert all(root.insert(key).value == key for key in keys)

    def walk(node):
        yield from [node.value] if node.value is not None else []
        for child in node.in_order():
            yield from walk(child)

    assert list(walk(root)) == sorted(keys)


def trie(conversations):
    """The expected nodes, from every beginning of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for key, own in members.items():
        below = [k for k in members if k[:len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(o[:-1] == k and o for o in members)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(key))
        out.append((min(own), len(key), min(members[key[:-1]]) if key else None, len(own), len(children), len(leaves), saved,
                    sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_brute_force_however_the_keys_are_cut(spark):
    rng = random.Random(6)
    said = [("user", "a b"), ("user", "a  b"), ("", "x"), ("assistant", ""), ("user", "é x y")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(5))] for c in range(150)}
    conversations |= {c: [said[0]] for c in (70_000, 140_000, 140_001, -3)} | {200: [said[0]] * 40, 201: [said[0]] * 41 + [said[1]]}
    turns = [(c, t or None, r or None, x or None, "extra") for c, own in conversations.items() for t, (r, x) in enumerate(own)]
    rows = spark.createDataFrame(rng.sample(turns, len(turns)) + [(None, 1, "user", "no conversation", "extra")],
                                 "conv_id long, turn int, role string, text string, key string")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for keys in (10, 100_000):
        got = conversation_trie.prefix_nodes(rows, every, tree_keys=keys).collect()
        assert sorted(map(tuple, got), key=str) == trie(conversations)
    assert conversation_trie.prefix_nodes(rows.limit(0)).count() == 0


def ranked(items, docs, k):
    """The expected ranking, from every document's score."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    texts = [(i, term.findall((t or "").translate(lower))) for i, t in docs]
    n, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holding = Counter(t for _, own in texts for t in set(own))
    out = []
    for item, text in items:
        scores = []
        for i, own in texts:
            score, m = 0, 10 + 90 * len(own) * n // total
            for t in set(term.findall((text or "").translate(lower))):
                df, tf = holding[t], own.count(t)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "é", "Straße", "K", "k", "İ"]
    text = lambda n: "".join(rng.choice(vocabulary[:1 + int(rng.paretovariate(0.4))]) + rng.choice(" ,\x00_\n") for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(700)] + [(700, None), (701, ""), (702, "w3 " * 30_000), (703, "?!"), (704, "w1"), (705, "w1")]
    items = [(i, text(12)) for i in range(20)] + [(20, " ".join(vocabulary)), (21, None), (22, "unheard of"), (23, "W1")]
    got = lexical_search.search(spark.createDataFrame(items, "item_id long, text string"),
                                spark.createDataFrame(docs, "doc_id long, text string").repartition(3), k=5)
    assert sorted(map(tuple, got.collect())) == ranked(items, docs, 5)


def test_search_of_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(items, docs).count() == lexical_search.search(items.limit(0), docs).count() == 0
