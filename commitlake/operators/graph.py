"""Graph jobs: author identities and file rename chains.

Both are iterative: each round is a join that lets a value travel one step
(label propagation) or doubles the distance a pointer covers (pointer
jumping).  Rounds are checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor recomputes one round, not the chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import email_key
from commitlake.operators.components import connected_components
from commitlake.operators.lineage import cut_lineage


def author_identity_merge(commits: DataFrame) -> DataFrame:
    """Email keys merged into persons when used with the same name, transitively.

    Connected components of the graph that links every email with its names;
    a person is called by the least email.
    """
    c = commits.where(F.col("commit_author.email").isNotNull()).select(
        email_key("commit_author.email").alias("email"), F.trim("commit_author.name").alias("name"))
    valid_name = F.col("name").isNotNull() & (F.col("name") != "") & ~F.col("name").endswith("[bot]")
    edges = cut_lineage(c.where(valid_name).distinct())
    node = F.xxhash64(F.lit("email"), "email")
    groups = connected_components(edges.select(node.alias("a"), F.xxhash64(F.lit("name"), "name").alias("b")))
    labels = c.select("email").distinct().withColumn("node", node).join(groups, "node", "left").select(
        "email", F.coalesce("component", "node").alias("component"))
    persons = labels.groupBy("component").agg(F.min("email").alias("person"), F.count(F.lit(1)).alias("component_size"))
    names = edges.groupBy("email").agg(F.array_sort(F.collect_set("name")).alias("names"))
    out = labels.join(persons, "component").join(names, "email", "left")
    return out.select("email", "person", "component_size",
                      F.coalesce("names", F.array().cast("array<string>")).alias("names"))


# The changed files of each commit's winning document, with fields that the clean columns drop.
RENAMES = {
    "renames": (
        "files array<struct<filename: string, status: string, previous_filename: string, sha: string>>",
        lambda d: d["files"],
    )
}


def rename_edges(commits: DataFrame) -> DataFrame:
    """The outgoing edge of every renamed-away path: (repo, path, next).

    ``commits`` must carry ``renames`` (see ``RENAMES``).  The latest rename
    of a path wins (by author date, then greater id, then greater filename).
    """
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.date").isNotNull()).select(
        "repo", "id", F.col("commit_author.date").alias("date"), F.explode("renames").alias("f"))
    e = c.where((F.col("f.status") == "renamed") & F.col("f.filename").isNotNull()
                & F.col("f.previous_filename").isNotNull()).select(
        "repo", F.col("f.previous_filename").alias("path"), F.col("f.filename").alias("next"), "date", "id")
    return e.groupBy("repo", "path").agg(
        F.max_by("next", F.struct("date", "id", "next")).alias("next"))


def _jump(state: DataFrame, rounds: int) -> DataFrame:
    """Pointer jumping: (repo, path, cur, hops, done) -> cur moves 2^rounds steps or stops at a terminal."""
    for _ in range(rounds):
        other = state.select("repo", F.col("path").alias("cur"), F.col("cur").alias("c2"),
                             F.col("hops").alias("h2"), F.col("done").alias("d2"))
        nxt = state.join(other, ["repo", "cur"], "left").select(
            "repo", "path",
            F.when(F.col("done"), F.col("cur")).otherwise(F.col("c2")).alias("cur"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("h2")).alias("hops"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("d2")).alias("done"),
        )
        state = cut_lineage(nxt)
    return state


def file_rename_chains(commits: DataFrame) -> DataFrame:
    """Final name and hop count of every renamed-away path, per repository.

    Each path has at most one outgoing edge, so the graph is a set of chains
    and rho-shaped cycles.  Pointer jumping finds the end of every chain in
    log2(longest chain) joins.  A path whose walk repeats gets a null final
    path and ``hops`` = nodes on its walk before the repeat minus one, i.e.
    its distance to the cycle plus the cycle length minus one.
    """
    edges = cut_lineage(rename_edges(commits))
    sources = edges.select("repo", F.col("path").alias("cur"), F.lit(False).alias("src_done"))
    init = edges.select("repo", "path", F.col("next").alias("cur"), F.lit(1).alias("hops"))
    init = init.join(sources, ["repo", "cur"], "left").select(
        "repo", "path", "cur", "hops", F.col("src_done").isNull().alias("done"))
    init = cut_lineage(init)
    # most files are renamed once: only paths of longer chains go through the rounds
    moving = init.where(~F.col("done"))
    reached = moving.select("repo", F.col("cur").alias("path")).distinct()
    linked = cut_lineage(moving.unionByName(init.where("done").join(reached, ["repo", "path"], "left_semi")))
    longest = linked.groupBy("repo").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)) + 1)
    walked = _jump(linked, rounds).unionByName(init.where("done").join(reached, ["repo", "path"], "left_anti"))
    ended = walked.where("done").select("repo", "path", F.col("cur").alias("final_path"), "hops")
    looping = walked.where(~F.col("done"))
    # after enough rounds every looping walk stands on its cycle
    on_cycle = cut_lineage(looping.select("repo", F.col("cur").alias("path")).distinct())
    cyc_edges = edges.join(on_cycle, ["repo", "path"], "left_semi")
    lab = cyc_edges.select("repo", "path", F.col("next").alias("cur"), F.least("path", "next").alias("lab"))
    for _ in range(rounds):
        other = lab.select("repo", F.col("path").alias("cur"), F.col("cur").alias("c2"), F.col("lab").alias("l2"))
        lab = cut_lineage(lab.join(other, ["repo", "cur"]).select(
            "repo", "path", F.col("c2").alias("cur"), F.least("lab", "l2").alias("lab")))
    cycle_len = lab.groupBy("repo", "lab").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_of = lab.select("repo", "path", "lab").join(cycle_len, ["repo", "lab"])
    # distance from each looping path to the first path on its cycle: a
    # second jump whose terminals are the cycle's paths
    tail_edges = edges.join(looping.select("repo", "path"), ["repo", "path"], "left_semi")
    in_c = on_cycle.select("repo", "path", F.lit(True).alias("in_c"))
    next_in_c = on_cycle.select("repo", F.col("path").alias("next"), F.lit(True).alias("next_in_c"))
    t = tail_edges.join(in_c, ["repo", "path"], "left").join(next_in_c, ["repo", "next"], "left")
    t = t.select("repo", "path",
                 F.when(F.col("in_c").isNotNull(), F.col("path")).otherwise(F.col("next")).alias("cur"),
                 F.when(F.col("in_c").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
                 (F.col("in_c").isNotNull() | F.col("next_in_c").isNotNull()).alias("done"))
    tails = _jump(cut_lineage(t), rounds)
    entry = tails.select("repo", "path", F.col("hops").alias("tail"), F.col("cur").alias("entry"))
    looped = entry.join(cycle_of.select("repo", F.col("path").alias("entry"), "cycle_len"), ["repo", "entry"])
    looped = looped.select("repo", "path", F.lit(None).cast("string").alias("final_path"),
                           (F.col("tail") + F.col("cycle_len") - 1).alias("hops"))
    return ended.unionByName(looped).select("repo", "path", "final_path", F.col("hops").cast("int"))
