"""Jobs that move data between harvest, topics, archive and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.columns import decode_text
from commitlake.operators import archive, harvest, merge, publish
from commitlake.operators.clean import clean_commits, clean_records, require_repo
from commitlake.schemas import COORDINATES
from commitlake.session import checkpoint_root, run_folder
from commitlake.sources import tables
from commitlake.sources.topics import FolderTopics, KafkaTopics, header_value
from commitlake.streaming.jobs import RAW_TOPIC, StreamRun, start_archiver, start_cleaner

PUBLISHED = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]


def clean_commits_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean commits, failing the whole job on the first record without a repository."""
    return require_repo(clean_commits(tables.commit_records(spark, data_dir)))


def with_published(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Coordinates of the topic's records and of those that earlier runs appended under ``path``."""
    known = records.select("topic", "partition", "offset")
    if not tables.table_bytes(spark, path):
        return known
    return known.union(spark.read.parquet(path).select("topic", "partition", "offset"))


def publish_raw_commits(spark: SparkSession, data_dir: str, topic_path: str | None = None, topic: str = RAW_TOPIC,
                        broker: KafkaTopics | None = None) -> DataFrame:
    """Append every harvested commit document to the raw topic as a keyless record.

    Partitions are those the raw topic already has; offsets continue after
    each partition's highest one.  Returns the appended records.  A ``broker``
    chooses both itself; then all records of its topics are returned.
    """
    checkpoint_root(spark)
    records = tables.commit_records(spark, data_dir)
    harvested = harvest.harvest_first_commits(tables.harvest_orgs(spark, data_dir),
                                              tables.api_responses(spark, data_dir))
    if broker:
        broker.write(harvested.select(F.encode("body", "UTF-8").alias("value")), topic)
        return broker.read(spark).select(*PUBLISHED)
    path = topic_path or f"{run_folder(spark, 'publish_raw_commits')}/raw_topic"
    heads = publish.partition_heads(with_published(spark, records, path), topic)
    new = publish.records_to_publish(spark, harvested, heads, topic)
    publish.append_to_folder_topic(new, path)
    return FolderTopics([path]).read(spark).select(*PUBLISHED)


def end_to_end_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Harvest, publish, clean and archive in one run.

    Returns one row per published record: where it was harvested from, the
    clean-topic JSON the cleaner wrote for it, and whether the archive holds
    its text.
    """
    checkpoint_root(spark)
    run = StreamRun(root or run_folder(spark, "end_to_end_ingest"))
    records = tables.commit_records(spark, data_dir)
    archived = tables.archive_records(spark, data_dir)
    harvested = harvest.harvest_first_commits(tables.harvest_orgs(spark, data_dir),
                                              tables.api_responses(spark, data_dir))
    heads = publish.partition_heads(with_published(spark, records, run.sink("raw_new")), RAW_TOPIC)
    new = publish.records_to_publish(spark, harvested.withColumnRenamed("repo", "name"), heads, RAW_TOPIC,
                                     order_cols=("org", "page", "pos", "name"))
    # the published rows keep their harvest position next to the topic columns
    new.write.mode("append").parquet(run.sink("raw_new"))
    topic = FolderTopics([tables.table_path(data_dir, tables.COMMIT_RECORDS), run.sink("raw_new")])
    start_cleaner(topic.read_stream(spark), run.sink("clean_topic"), run.checkpoint("cleaner"))
    start_archiver(topic.read_stream(spark), run.sink("archive"), run.checkpoint("archiver"), archived=archived)
    published = spark.read.parquet(run.sink("raw_new")).select(
        "org", F.col("name").alias("repo"), "page", "pos", *COORDINATES, decode_text("value").alias("text"))
    clean = spark.read.parquet(run.sink("clean_topic")).select(
        header_value("headers", "source").alias("source"), F.decode("value", "UTF-8").alias("clean_value"))
    arch = archive.archive_after(archived, archive.read_archive(spark, run.sink("archive"))).select(
        *COORDINATES, F.col("value").alias("archived_text"))
    src = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    out = published.withColumn("source", src).join(clean, "source", "left").join(arch, COORDINATES, "left")
    return out.select("org", "repo", "page", "pos", "clean_value",
                      F.coalesce(F.col("archived_text") == F.col("text"), F.lit(False)).alias("archived"))


def merge_commits_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert clean commits into a table keyed by id; the greatest source record wins."""
    records = tables.commit_records(spark, data_dir)
    clean = clean_records(records, keep=COORDINATES + ["timestamp"]).distinct()
    path = table or f"{run_folder(spark, 'merge_commits_upsert')}/commits"
    return merge.merge(spark, path, merge.as_source_rows(clean))
