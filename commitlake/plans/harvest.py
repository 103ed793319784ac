"""Batch jobs over the landed REST API responses: the harvest and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators import api, harvest
from commitlake.session import checkpoint_root
from commitlake.sources import tables


def _inputs(spark, data_dir):
    checkpoint_root(spark)
    return tables.harvest_orgs(spark, data_dir), tables.api_responses(spark, data_dir)


def harvest_first_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw document of the first listed commit of every listed repository of every enabled target."""
    return harvest.harvest_first_commits(*_inputs(spark, data_dir))


def harvest_first_k_commits(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The first k listed commits of every listed repository, with whether each detail landed."""
    return harvest.harvest_first_k_commits(*_inputs(spark, data_dir), k)


def harvest_listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and repositories reached per target, and whether the listing is complete."""
    return harvest.listing_status(*_inputs(spark, data_dir))


def harvest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed responses that are missing or unusable, with the reason, for refetching."""
    return harvest.harvest_rejects(*_inputs(spark, data_dir))


def next_harvest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for the next harvest: what failed, is missing or changed since it landed."""
    return harvest.next_requests(*_inputs(spark, data_dir))


def org_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository inventory: every element of every kept listing page."""
    return harvest.org_repositories(*_inputs(spark, data_dir))


def repo_commit_list_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of each listed repository's landed commit list."""
    return harvest.repo_commit_list_status(*_inputs(spark, data_dir))


def api_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses per organisation, kind and status."""
    return api.api_status_summary(tables.api_responses(spark, data_dir))


def api_refetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing history of every URL landed more than once."""
    return api.api_refetch_history(tables.api_responses(spark, data_dir))


def harvest_topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target organisation: harvested commits already in the history, and new ones.

    A harvest republishes every first-listed commit, ingested or not; this
    report shows how much of a harvest the raw history (topics and archive)
    already holds, by commit id, before publishing it again.
    """
    from pyspark.sql import functions as F

    from commitlake.plans.commit_table import commit_table

    docs = harvest.harvest_first_commits(*_inputs(spark, data_dir))
    known = commit_table(spark, data_dir).select(F.col("id").alias("sha"), F.lit(True).alias("_known"))
    joined = docs.join(known, "sha", "left")
    return joined.groupBy("org").agg(
        F.count(F.lit(1)).alias("harvested"),
        F.count_distinct("sha").alias("distinct_commits"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("already_ingested"),
        F.count_if(F.col("_known").isNull() & F.col("sha").isNotNull()).alias("new_commits"),
        F.count_if(F.col("sha").isNull()).alias("without_sha"),
    )
