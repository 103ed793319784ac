"""Beginnings that conversations share, as the nodes of a prefix trie."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.mixing import n_words
from commitlake.llm.radix_tree import Node
from commitlake.operators.lineage import stored
from commitlake.sources.tables import read_table

WIDTH = 20  # bytes of a turn's id: hash of role and text, then its number of words
ID_BLOCK = 16  # bits of a conversation's number that stay within one block of a sequence's members
TREE_KEYS = 20_000  # about so many distinct conversations in one tree, at most
NOTHING = sha256(b"").hexdigest()
NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string, words long, shared binary, parent_shared binary"""


def turn_id(role: Column, text: Column) -> Column:
    """Hexadecimal digits of a turn's big-endian id of ``WIDTH`` bytes; equal for equal role and text only."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(content), F.lpad(F.hex(n_words(text)), 8, "0"))


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct turn sequences with their members, in blocks of neighbouring numbers.

    Columns: key (the turns' ids), block, n, least (conversation) and ids (decimal, rising, comma-joined).
    """
    keys = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "id"))).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key")))
    each = conversations.select("conv_id").where("conv_id is not null").distinct().join(keys, "conv_id", "left").select(
        "conv_id", F.coalesce("key", F.lit(b"")).alias("key"), F.shiftright("conv_id", ID_BLOCK).alias("block"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return each.groupBy("key", "block").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))


def planted(blocks: Iterator[pd.DataFrame]) -> tuple[Node, bytes, bytes] | None:
    """A tree of the given sequences, sorted by key and block, with the first key and the last."""
    root, first, key, ends = Node(), None, None, None
    for rows in blocks:
        for now, n, least, ids in zip(rows["key"], rows["n"], rows["least"], rows["ids"]):
            now = bytes(now)
            if now != key:
                key, ends = now, root.insert(now)
                ends.value = [0, least, sha256()]
                first = now if first is None else first
            else:
                ends.value[2].update(b",")
            ends.value[0] += n
            ends.value[1] = min(ends.value[1], least)
            ends.value[2].update(ids.encode())
    return None if key is None else (root, first, key)


def turn_nodes(root: Node) -> Iterator[tuple[int, int, list | None]]:
    """Nodes that end with a whole turn, parents and earlier siblings first.

    Yields the parent's position in this order (-1 for the root), the words of
    the last turn, and the value of the sequence that ends there.
    """
    yield -1, 0, root.value
    n, open_ = 1, [(child, 0, b"") for child in reversed(list(root.in_order()))]
    while open_:
        node, parent, part = open_.pop()
        part += node.path
        whole = len(part) // WIDTH * WIDTH
        for end in range(WIDTH, whole + 1, WIDTH):
            yield parent, int.from_bytes(part[end - 4:end]), node.value if end == len(part) else None
            parent, n = n, n + 1
        open_ += [(child, parent, part[whole:]) for child in reversed(list(node.in_order()))]


def prefix_marks(key: bytes) -> list[bytes]:
    """A hash for each beginning of a sequence, from no turn to all."""
    state, marks = md5(), [md5().digest()]
    for start in range(0, len(key), WIDTH):
        state.update(key[start:start + WIDTH])
        marks.append(state.digest())
    return marks


def tree_rows(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one range of sequences.

    Nodes on the way to the first and the last key may go on in neighbouring
    ranges.  They carry a hash of their prefix in ``shared``, and count only what the
    others below them hold; ``parent_shared`` names such a parent.
    """
    tree = planted(blocks)
    if tree is None:
        return
    root, first, last = tree
    parents, words, values = map(list, zip(*turn_nodes(root)))
    size = len(parents)
    depth, shared, to_last = [0] * size, dict(enumerate(prefix_marks(first))), prefix_marks(last)
    for i in range(1, size):
        depth[i] = depth[parents[i]] + 1
    at = size - 1
    while at >= 0:
        shared[at] = to_last[depth[at]]
        at = parents[at]
    n, least = [v[0] if v else 0 for v in values], [v[1] if v else None for v in values]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in range(size - 1, -1, -1):
        up, closed = parents[i], i not in shared
        if closed:
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * words[i]
        if up >= 0:
            n[up] += n[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            if closed:
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
    for start in range(0, size, 20_000):
        some = range(start, min(size, start + 20_000))
        yield pd.DataFrame({
            "conv_id": least[start:some.stop], "depth": depth[start:some.stop],
            "parent_conv_id": pd.array([None if i == 0 or parents[i] in shared else least[parents[i]] for i in some], "Int64"),
            "n_convs": n[start:some.stop], "n_children": children[start:some.stop], "n_leaves": leaves[start:some.stop],
            "saved_tokens": saved[start:some.stop],
            "ends_sha256": [values[i][2].hexdigest() if values[i] else None for i in some], "words": words[start:some.stop],
            "shared": [shared.get(i) for i in some], "parent_shared": [shared.get(parents[i]) for i in some]})


def joined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finishes the shared nodes, whose counts are summed over the trees: adds up what lies below them."""
    held = list(parts)
    if not held:
        return
    rows = pd.concat(held, ignore_index=True).sort_values("depth", ascending=False, kind="stable")
    nodes = {key: row for key, row in zip(rows["shared"].map(bytes), rows.to_dict("records"))}
    for node in nodes.values():
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            up = nodes[bytes(node["parent_shared"])]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = up["conv_id"]
    out = pd.DataFrame(list(nodes.values()))
    yield out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row per distinct beginning of a conversation: its first d turns, from none (the root) on.

    A conversation is its rows of ``turns`` by rising turn, null first; rows of
    one turn follow in the order of their ids.  Null roles and texts are empty.
    ``conversations`` may list further conversations, which have no turns.
    Rows without a conv_id are left out; an empty table gives no rows.

    Distinct sequences are sorted and cut into ranges of bounded size, however
    many conversations repeat one or begin alike, and each range becomes an
    adaptive radix tree over the turns' ids.  Only beginnings that reach over a
    cut are put together afterwards: two for each range at most, times their
    turns.  A conversation's ids (20 bytes a turn) must fit a task.

    Returns conv_id (least member), depth, parent_conv_id (the least member of
    the beginning one turn shorter), n_convs (members), n_children, n_leaves
    (longest beginnings below, itself included), saved_tokens (words that
    members need not repeat, summed over all beginnings below, itself
    included), and ends_sha256 (of the members that end here).
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), turn_id(F.col(role), F.col(text)).alias("id"))
    every = rows.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select(F.col(conv_id).cast("long")))
    keys = stored(sequences(rows, every), "conversation-trie")
    trees = max(math.ceil(keys.count() / tree_keys), turns.sparkSession.sparkContext.defaultParallelism)
    nodes = stored(keys.repartitionByRange(trees, "key").sortWithinPartitions("key", "block").mapInPandas(tree_rows, NODE),
                   "conversation-trie")

    once = nodes.where("shared is not null").groupBy("shared").agg(*(
        how(c).alias(c) for how, names in (
            (F.min, ["conv_id", "depth", "parent_conv_id"]), (F.sum, ["n_convs", "n_children", "n_leaves", "saved_tokens"]),
            (F.max, ["ends_sha256", "words", "parent_shared"])) for c in names))
    shared = stored(once.select(nodes.columns).coalesce(1).mapInPandas(joined, NODE), "conversation-trie")
    own = nodes.where("shared is null")
    below = own.where("parent_shared is not null").drop("parent_conv_id").join(
        shared.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("parent_conv_id")), "parent_shared")
    out = own.where("parent_shared is null").unionByName(below).unionByName(shared)
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beginnings that the conversations of a corpus share."""
    return prefix_nodes(read_table(spark, data_dir, "conversations"))
