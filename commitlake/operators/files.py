"""The file-change table and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import email_key, file_directory, file_extension, month_start, utc_date
from commitlake.operators.topk import top_k_per_group


def commit_files_flat(commits: DataFrame) -> DataFrame:
    """One row per non-null element of ``files`` of each commit with a repo.

    ``posexplode`` runs inside the scan's stage; a commit touching hundreds
    of files only multiplies rows, it never moves the commit.
    """
    c = commits.where(F.col("repo").isNotNull()).select(
        "id", "repo", F.col("commit_author.date").alias("author_date"),
        email_key("commit_author.email").alias("author"),
        F.posexplode("files").alias("pos", "f"))
    c = c.where(F.col("f").isNotNull())
    return c.select(
        "id", "repo", F.col("pos").cast("int").alias("pos"),
        F.col("f.filename").alias("filename"),
        F.col("f.status").alias("status"),
        F.col("f.additions").alias("additions"),
        F.col("f.deletions").alias("deletions"),
        F.col("f.changes").alias("changes"),
        file_extension("f.filename").alias("ext"),
        file_directory("f.filename").alias("dir"),
        "author_date", "author",
    )


FLAT_COLUMNS = ["id", "repo", "pos", "filename", "status", "additions", "deletions", "changes", "ext", "dir",
                "author_date"]


def file_hotspots(flat: DataFrame, k: int = 20) -> DataFrame:
    f = flat.where(F.col("filename").isNotNull())
    per_file = f.groupBy("repo", "filename").agg(
        F.count_distinct("id").alias("commits"),
        F.coalesce(F.sum("changes"), F.lit(0)).cast("long").alias("churn"),
        F.count_distinct("author").alias("authors"),
        F.max("author_date").alias("last_changed"),
    )
    ranked = top_k_per_group(
        per_file, ["repo"],
        [F.col("commits").desc(), F.col("churn").desc(), F.col("filename").asc()], k)
    return ranked.select("repo", F.col("rank").cast("int"), "filename", "commits", "churn", "authors", "last_changed")


def extension_churn(flat: DataFrame) -> DataFrame:
    f = flat.where(F.col("author_date").isNotNull() & F.col("ext").isNotNull())
    return f.groupBy(month_start(utc_date("author_date")).alias("month"), "ext").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("id").alias("commits"),
        F.coalesce(F.sum("additions"), F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).cast("long").alias("deletions"),
        F.coalesce(F.sum("changes"), F.lit(0)).cast("long").alias("changes"),
    )


def file_status_mix(flat: DataFrame) -> DataFrame:
    per_status = flat.groupBy("repo", "status").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("id").alias("commits"))
    totals = flat.groupBy("repo").agg(F.count(F.lit(1)).alias("_total"))
    # one total per repository: the join side is as small as the repository list
    return per_status.join(totals, "repo").select(
        "repo", "status", "files", "commits", (F.col("files") / F.col("_total")).alias("share"))


def co_changed_file_pairs(flat: DataFrame, min_together: int = 3) -> DataFrame:
    """File pairs changed together in at least ``min_together`` commits of a repo.

    Files changed in fewer than ``min_together`` commits cannot be part of a
    reported pair and are dropped first.  Pairs are then formed within each
    commit among its remaining distinct filenames, so the work is bounded by
    the files of one commit, never by the size of a repository; pairs are
    counted with map-side partial aggregation before the shuffle on
    (repo, file_a, file_b).
    """
    files = flat.where(F.col("filename").isNotNull()).select("repo", "id", "filename").distinct()
    support = files.groupBy("repo", "filename").agg(F.count(F.lit(1)).alias("support"))
    # a pair can reach min_together only if both files did (a-priori pruning):
    # pairs are formed only among each commit's frequently changed files
    frequent = support.where(F.col("support") >= min_together).select("repo", "filename")
    kept = files.join(frequent, ["repo", "filename"], "left_semi")
    per_commit = kept.groupBy("repo", "id").agg(F.array_sort(F.collect_list("filename")).alias("names"))
    a = per_commit.select("repo", "id", F.posexplode("names").alias("i", "file_a"), "names")
    pairs = a.select("repo", "id", "file_a", F.explode(F.slice("names", F.col("i") + 2, F.lit(1_000_000_000)))
                     .alias("file_b"))
    together = pairs.groupBy("repo", "file_a", "file_b").agg(F.count(F.lit(1)).alias("together")).where(
        F.col("together") >= min_together)
    sa = support.select("repo", F.col("filename").alias("file_a"), F.col("support").alias("support_a"))
    sb = support.select("repo", F.col("filename").alias("file_b"), F.col("support").alias("support_b"))
    out = together.join(sa, ["repo", "file_a"]).join(sb, ["repo", "file_b"])
    return out.select("repo", "file_a", "file_b", "together", "support_a", "support_b",
                      (F.col("together") / F.least("support_a", "support_b")).alias("confidence"))


def truck_factor(flat: DataFrame, commits: DataFrame) -> DataFrame:
    """How few authors own more than half of each repository's files, and who they are.

    ``flat`` has the changed files of ``commits``.  A file's owner is the
    author (by e-mail address) of most commits that touch it; of equals, the
    first by name.  Counts are combined before each shuffle, so that each
    author of a repository is one narrow row when they are ranked.
    """
    authors = commits.where(F.col("commit_author.email").isNotNull()).select("id", email_key("commit_author.email").alias("author"))
    touched = flat.where(F.col("filename").isNotNull()).select("id", "repo", "filename").distinct().join(authors, "id")
    per_author = touched.groupBy("repo", "filename", "author").agg(F.count(F.lit(1)).alias("commits"))
    owner = F.min_by("author", F.struct(-F.col("commits"), F.col("author")))
    owned = (per_author.groupBy("repo", "filename").agg(owner.alias("author"))
             .groupBy("repo", "author").agg(F.count(F.lit(1)).alias("owned")))
    totals = owned.groupBy("repo").agg(F.sum("owned").alias("files"), F.count(F.lit(1)).alias("owners"))
    before = Window.partitionBy("repo").orderBy(F.desc("owned"), "author").rowsBetween(Window.unboundedPreceding, -1)
    ranked = owned.withColumn("before", F.coalesce(F.sum("owned").over(before), F.lit(0))).join(totals, "repo")
    # an owner is needed as long as those before hold no more than half
    key = F.sort_array(F.collect_list(F.struct((-F.col("owned")).alias("o"), "author")))["author"]
    return ranked.where(F.col("before") * 2 <= F.col("files")).groupBy("repo", "files", "owners").agg(
        F.count(F.lit(1)).alias("truck_factor"), key.alias("key_owners")).select(
        "repo", "files", "owners", "truck_factor", "key_owners")
