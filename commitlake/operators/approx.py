"""Approximate reports in bounded memory per group.

HyperLogLog++ sketches (``approx_count_distinct``) and quantile summaries
(``percentile_approx``) are merged from per-task partial states, so a hot
repository costs a fixed-size state, not a list of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.columns import commit_size, email_key, month_start, utc_date

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_repo(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull() & F.col("commit_author.email").isNotNull()
                      & F.col("commit_author.date").isNotNull())
    return c.groupBy("repo", month_start(utc_date("commit_author.date")).alias("month")).agg(
        F.approx_count_distinct(email_key("commit_author.email"), DISTINCT_RSD).alias("approx_authors"))


def approx_change_quantiles_per_repo(commits: DataFrame) -> DataFrame:
    c = commits.where(F.col("repo").isNotNull()).select("repo", commit_size("stats").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.95], QUANTILE_ACCURACY)
    return c.groupBy("repo").agg(F.count(F.lit(1)).alias("commits"), q.alias("q")).select(
        "repo", "commits", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))


def approx_top_files(flat: DataFrame, k: int = 100) -> DataFrame:
    """The k most changed repo/file paths.

    Counts are exact (combined map-side, then by item); the top k is taken
    with a bounded per-task heap, so memory stays O(k) per task.
    """
    items = flat.where(F.col("filename").isNotNull()).select(
        F.concat("repo", F.lit("/"), "filename").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("item").asc()).limit(k)
    # ranks over the k rows left: a single small partition
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("item").asc()))
    return top.select(rank.cast("int").alias("rank"), "item", "est_count")


def approx_daily_distinct_files(flat: DataFrame) -> DataFrame:
    f = flat.where(F.col("filename").isNotNull() & F.col("author_date").isNotNull())
    return f.groupBy(utc_date("author_date").alias("day")).agg(
        F.approx_count_distinct(F.concat("repo", F.lit("/"), "filename"), DISTINCT_RSD).alias("approx_paths"))
