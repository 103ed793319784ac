"""Single steps of the cleaning and harvest pipelines, as inspectable jobs.

Each job runs one step of a pipeline over the whole input tables and shows
its output, for debugging a pipeline stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.columns import decode_text, next_page_url, parse_commit, repo_name
from commitlake.operators import harvest
from commitlake.schemas import COORDINATES, RAW_COMMIT, TOPIC_RECORD
from commitlake.session import checkpoint_root, run_folder
from commitlake.sources import tables
from commitlake.sources.topics import FolderTopics, KafkaTopics
from commitlake.streaming import jobs
from commitlake.streaming.operators import distinct_records


def topic_stream_records(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: KafkaTopics | FolderTopics | None = None) -> DataFrame:
    """The raw topic read as a stream from its earliest record, each coordinate once."""
    run = jobs.StreamRun(root or run_folder(spark, "topic_stream_records"))
    topics = source or FolderTopics([tables.table_path(data_dir, tables.COMMIT_RECORDS)])
    records = distinct_records(topics.read_stream(spark)).select(*TOPIC_RECORD.fieldNames())
    w = (records.writeStream.format("parquet").option("path", run.sink("records"))
         .option("checkpointLocation", run.checkpoint("reader")))
    jobs.run_query(w)
    return spark.read.schema(records.schema).parquet(run.sink("records"))


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key and value bytes as text (invalid UTF-8 as U+FFFD), per distinct coordinate."""
    r = tables.commit_records(spark, data_dir)
    return r.select(*COORDINATES, decode_text("key").alias("key"), decode_text("value").alias("value")).distinct()


def parsed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record parsed with the declared schema and expanded to its five fields."""
    r = tables.commit_records(spark, data_dir)
    parsed = r.select(*COORDINATES, parse_commit(decode_text("value"), RAW_COMMIT).alias("doc"))
    return parsed.select(*COORDINATES, "doc.*").distinct()


def repo_of_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sha, url, repo) of each distinct record: the repository name derived from the URL."""
    r = tables.commit_records(spark, data_dir)
    doc = r.select(*COORDINATES, parse_commit(decode_text("value"), "sha string, url string").alias("d"))
    return doc.select(*COORDINATES, "d.sha", "d.url", repo_name("d.url").alias("repo")).distinct()


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed listing page with whether its Link header names a next page, and which."""
    r = tables.api_responses(spark, data_dir).where(F.col("page").isNotNull())
    nxt = next_page_url("link")
    return r.select("org", "request_url", "page", "status", "fetched_at",
                    nxt.isNotNull().alias("has_next"), nxt.alias("next_url"))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing pages a harvest keeps for each target, walking next links from page 1."""
    checkpoint_root(spark)
    orgs, responses = tables.harvest_orgs(spark, data_dir), tables.api_responses(spark, data_dir)
    kept = harvest.kept_listing_pages(orgs, harvest.latest_landings(responses))
    return kept.select("org", "base_url", "page", "request_url", "final", "complete",
                       F.json_array_length("body").alias("items"))


def harvest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing URL of each target and the commit-list URL of each listed repository."""
    checkpoint_root(spark)
    orgs, responses = tables.harvest_orgs(spark, data_dir), tables.api_responses(spark, data_dir)
    repos = harvest.listed_repositories(harvest.kept_listing_pages(orgs, harvest.latest_landings(responses)))
    return repos.where(F.col("name").isNotNull()).select(
        "org", "page", "pos", F.col("name").alias("repo"),
        harvest.first_page_url(F.col("base_url"), F.col("org")).alias("listing_url"),
        harvest.commit_list_url(F.col("base_url"), F.col("org"), F.col("name")).alias("commit_list_url"))
