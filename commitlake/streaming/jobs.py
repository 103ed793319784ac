"""Streaming jobs over the raw commit topic.

Each job reads the topic from its earliest record, runs until it has caught
up (``availableNow``) or continuously (``continuous=True``), and keeps its
progress in a checkpoint of its own, so a stop at any point followed by a
restart neither loses nor repeats output.  Sinks are exactly-once: the
Parquet file sink's commit log, or ``foreachBatch`` writes that overwrite a
folder per batch id, which makes a replayed batch harmless.

Where no folder is given, each run writes under a fresh folder of the
session's checkpoint root; the returned DataFrame reads the sink back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import activity, archive, coverage, validate
from commitlake.operators.clean import clean_text
from commitlake.operators.lineage import scratch, stored
from commitlake.schemas import CLEAN_COMMIT, COORDINATES
from commitlake.session import run_folder
from commitlake.sources import tables
from commitlake.sources.topics import FolderTopics, KafkaTopics, with_source_header, write_topic_stream
from commitlake.streaming import operators as ops

CLEAN_TOPIC = "forge.commits.clean"
RAW_TOPIC = archive.RAW_TOPIC
ORG_TOPICS = "forge.commits.org."
UNROUTED_TOPIC = "forge.commits.unrouted"
SPIKE_EVENT = "repo string, day date, records long, baseline double, standing boolean"
ROUTED_RECORD = "target_topic string, topic string, partition int, offset long, key binary, value binary"


@dataclass
class StreamRun:
    """Where one streaming job keeps its sink(s) and checkpoint(s)."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _run(spark: SparkSession, job: str, root: str | None) -> StreamRun:
    return StreamRun(root or run_folder(spark, job))


def _source(spark: SparkSession, data_dir: str, topics: KafkaTopics | FolderTopics | None = None) -> DataFrame:
    """The stream of raw records: the given topics, or else the landed ones in ``data_dir``."""
    return (topics or FolderTopics([tables.table_path(data_dir, tables.COMMIT_RECORDS)])).read_stream(spark)


def run_query(writer, continuous: bool = False):
    """Start a query; unless continuous, wait until it has caught up and stopped."""
    if continuous:
        return writer.start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _batch_folder_writer(path: str):
    """foreachBatch body writing each batch to ``batch_id=<id>`` (overwrite: replays are harmless)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """State of an update log written by batch folders, now or ``before`` a batch: last version per key."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


# --- cleaner and archiver -------------------------------------------------------------------


def start_cleaner(records: DataFrame, sink, checkpoint: str, continuous: bool = False):
    """The cleaner: raw topic records to JSON records on the clean topic."""
    return run_query(write_topic_stream(ops.clean_topic_records(records), sink, CLEAN_TOPIC, checkpoint,
                                        "cleaner"), continuous)


def start_archiver(records: DataFrame, path: str, checkpoint: str, topic: str = RAW_TOPIC,
                   archived: DataFrame | None = None, continuous: bool = False):
    """The archiver: raw-topic records verbatim into the archive, partitioned by topic and partition.

    ``archived`` (coordinates already in an existing archive) are skipped
    with a stream-static anti-join.
    """
    rows = ops.archive_stream(records, topic)
    if archived is not None:
        rows = rows.join(archived.select(*COORDINATES).distinct(), COORDINATES, "left_anti")
    w = (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
         .partitionBy("topic", "partition").queryName("archiver"))
    return run_query(w, continuous)


def read_clean_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def clean_commits_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: KafkaTopics | FolderTopics | None = None) -> DataFrame:
    """Clean the raw topic onto the clean topic; returns the clean topic's values."""
    run = _run(spark, "clean_commits_stream", root)
    start_cleaner(_source(spark, data_dir, source), run.sink("clean_topic"), run.checkpoint("cleaner"))
    return read_clean_topic(spark, run.sink("clean_topic")).select(F.decode("value", "UTF-8").alias("value"))


def clean_topic_readback(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed commits read back from the clean topic's JSON values."""
    values = clean_commits_stream(spark, data_dir, root)
    parsed = values.select(F.from_json("value", CLEAN_COMMIT).alias("c"))
    return parsed.select("c.*")


def fan_out_clean_and_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One raw stream feeding the cleaner and the archiver as independent queries.

    Returns (sink, id): the ids found in each sink afterwards.
    """
    run = _run(spark, "fan_out_clean_and_archive", root)
    raw = _source(spark, data_dir).where(F.col("topic") == RAW_TOPIC)
    start_cleaner(raw, run.sink("clean_topic"), run.checkpoint("cleaner"))
    start_archiver(raw, run.sink("archive"), run.checkpoint("archiver"))
    clean = read_clean_topic(spark, run.sink("clean_topic")).select(
        F.lit("clean").alias("sink"),
        F.from_json(F.decode("value", "UTF-8"), "id string")["id"].alias("id"))
    archived = clean_text(archive.read_archive(spark, run.sink("archive")).withColumnRenamed("value", "text"),
                          "text", keep=COORDINATES).select(F.lit("archive").alias("sink"), "id")
    return clean.unionByName(archived)


# --- stateful aggregations ------------------------------------------------------------------


def stream_repo_hourly_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per (repo, hour) counts kept current as records arrive (update log of changed windows)."""
    run = _run(spark, "stream_repo_hourly_counts", root)
    agg = ops.repo_hourly_counts(_source(spark, data_dir))
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint("counts"))
         .foreachBatch(_batch_folder_writer(run.sink("updates"))))
    run_query(w)
    return latest_per_key(spark, run.sink("updates"), ["repo", "window_start"])


def stream_repo_counts_watermarked(spark: SparkSession, data_dir: str, lateness: str = "2 hours",
                                   root: str | None = None) -> DataFrame:
    """Hourly counts with a lateness bound: each window appended once, when it closes."""
    run = _run(spark, "stream_repo_counts_watermarked", root)
    agg = ops.repo_counts_watermarked(_source(spark, data_dir), lateness)
    w = (agg.writeStream.outputMode("append").format("parquet").option("path", run.sink("windows"))
         .option("checkpointLocation", run.checkpoint("windows")))
    run_query(w)
    return spark.read.schema(agg.schema).parquet(run.sink("windows"))


def stream_dedup_commits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each commit id emitted once, on first arrival, also across restarts."""
    run = _run(spark, "stream_dedup_commits", root)
    first = ops.first_per_id(_source(spark, data_dir))
    w = (first.writeStream.format("parquet").option("path", run.sink("commits"))
         .option("checkpointLocation", run.checkpoint("dedup")))
    run_query(w)
    return spark.read.schema(first.schema).parquet(run.sink("commits"))


def stream_new_repo_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One alert per repository, the first time it appears."""
    run = _run(spark, "stream_new_repo_alerts", root)
    alerts = ops.new_repo_alerts(_source(spark, data_dir))
    w = (alerts.writeStream.format("parquet").option("path", run.sink("alerts"))
         .option("checkpointLocation", run.checkpoint("alerts")))
    run_query(w)
    return spark.read.schema(alerts.schema).parquet(run.sink("alerts")).select("repo")


def stream_author_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800,
                           root: str | None = None) -> DataFrame:
    """Author activity sessions, kept complete as commits arrive."""
    run = _run(spark, "stream_author_sessions", root)
    sessions = ops.author_sessions(_source(spark, data_dir), gap_seconds)
    w = (sessions.writeStream.outputMode("complete").option("checkpointLocation", run.checkpoint("sessions"))
         .foreachBatch(_batch_folder_writer(run.sink("snapshots"))))
    run_query(w)
    snaps = spark.read.parquet(run.sink("snapshots"))
    last = snaps.agg(F.max("batch_id").alias("b"))
    return snaps.join(last, snaps["batch_id"] == last["b"], "left_semi").drop("batch_id")


def stream_partition_progress(spark: SparkSession, data_dir: str, root: str | None = None,
                              source: KafkaTopics | FolderTopics | None = None) -> DataFrame:
    """Per topic partition consumption progress, whatever order records arrive in.

    A late record can change the count of others, so the stream keeps the
    coordinate and time of every record, and the report is read from these.
    """
    run = _run(spark, "stream_partition_progress", root)
    seen = ops.distinct_records(_source(spark, data_dir, source).select(*COORDINATES, "timestamp"))
    run_query(seen.writeStream.format("parquet").option("path", run.sink("seen"))
              .option("checkpointLocation", run.checkpoint("progress")))
    return coverage.partition_progress(spark.read.schema(seen.schema).parquet(run.sink("seen")))


def stream_activity_spikes(spark: SparkSession, data_dir: str, days: int = 28, least: int = 3, factor: float = 3,
                           root: str | None = None, source: KafkaTopics | FolderTopics | None = None) -> DataFrame:
    """Alert when a repository suddenly gets far more records than usual.

    Each micro-batch looks again at all days of the repositories that it
    touches, as a late record can make a past day a spike or lift the usual
    level above one.  What changed goes to the sink ``alerts`` as an alert or a
    withdrawal.  A batch repeated after a stop overwrites its own part of the
    counts and alerts.  Returns the alerts that stand.
    """
    run = _run(spark, "stream_activity_spikes", root)
    counts, alerts = run.sink("counts"), run.sink("alerts")
    spark.createDataFrame([], SPIKE_EVENT).write.mode("ignore").parquet(f"{alerts}/batch_id=-1")

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{counts}/batch_id={batch_id}").select("repo").distinct()
        daily = latest_per_key(spark, counts, ["repo", "day"]).join(touched, "repo", "left_semi")
        sent = latest_per_key(spark, alerts, ["repo", "day"], before=batch_id).where("standing").join(touched, "repo", "left_semi")
        now = activity.activity_spikes(daily, days, least, factor).withColumn("standing", F.lit(True))
        old = sent.select("repo", "day", F.struct("records", "baseline").alias("old"))
        both = now.join(old, ["repo", "day"], "full").where(~F.struct("records", "baseline").eqNullSafe(F.col("old")))
        news = both.select("repo", "day", "records", "baseline", F.coalesce("standing", F.lit(False)).alias("standing"))
        news.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    daily = ops.repo_daily_counts(_source(spark, data_dir, source))
    run_query(daily.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint("spikes")).foreachBatch(alert))
    return latest_per_key(spark, alerts, ["repo", "day"]).where("standing").select("repo", "day", "records", "baseline")


# --- splitting and archiving ----------------------------------------------------------------


def stream_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming split into a clean sink and a quarantine sink; returns the quarantine."""
    run = _run(spark, "stream_quarantine", root)
    records = ops.distinct_records(_source(spark, data_dir))
    clean_path, quarantine_path = run.sink("clean"), run.sink("quarantine")

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = validate.check_records(batch, keep=()).persist()
        accepted, rejected = validate.split_records(checked)
        accepted.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        checked.unpersist()

    w = records.writeStream.option("checkpointLocation", run.checkpoint("split")).foreachBatch(split)
    run_query(w)
    return spark.read.parquet(quarantine_path).drop("batch_id")


def stream_archive_rolling(spark: SparkSession, data_dir: str, n: int = 3, root: str | None = None) -> DataFrame:
    """Archive the raw topic continuously in files of at most n consecutive records.

    Each micro-batch's new records are cut into groups of n consecutive
    offsets per partition and written one group per file under the batch's
    folder.  Returns one row per archive file with its offset range.
    """
    run = _run(spark, "stream_archive_rolling", root)
    rows = ops.archive_stream(_source(spark, data_dir), RAW_TOPIC)
    path, files = run.sink("archive"), run.sink("files")

    def write(batch: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            # ranking reads its input twice, which would run the stream's de-duplication twice
            grouped = archive.rolling_groups(stored(batch, "archive_batch"), n)
            written = archive.write_rolling(grouped, f"{path}/batch_id={batch_id}", n)
            written.write.mode("overwrite").parquet(f"{files}/batch_id={batch_id}")

    w = rows.writeStream.option("checkpointLocation", run.checkpoint("archiver")).foreachBatch(write)
    run_query(w)
    return spark.read.parquet(files).select("topic", "partition", "batch_id", "file", F.col("offset").alias("first_offset"),
                                            "last_offset", "n")


def route_commits_by_org(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: KafkaTopics | FolderTopics | None = None, broker: KafkaTopics | None = None) -> DataFrame:
    """Route the raw commit stream to one topic per enabled target organisation.

    Records go out unchanged.  Without a ``broker``, the topics are folders
    below ``root``; each micro-batch overwrites its own part of them, so a
    restart neither loses nor repeats a record.  A broker may receive a batch
    again after a stop; the header of each record names its source, by which
    consumers can tell copies.  Returns the content of all output topics.
    """
    run = _run(spark, "route_commits_by_org", root)
    path, orgs = run.sink("topics"), tables.harvest_orgs(spark, data_dir)

    def route(batch: DataFrame, batch_id: int) -> None:
        records = batch.persist()
        routed = ops.routed_records(records, orgs, ORG_TOPICS, UNROUTED_TOPIC)
        if broker:
            broker.write(with_source_header(routed).select(F.col("target_topic").alias("topic"), "key", "value", "headers"))
        else:
            # neighbouring topics share a task and large ones have several, so files grow with topics and tasks, not with their product
            dealt = routed.repartitionByRange("target_topic", *COORDINATES)
            dealt.write.mode("overwrite").partitionBy("target_topic").parquet(f"{path}/batch_id={batch_id}")
        records.unpersist()

    records = ops.distinct_records(_source(spark, data_dir, source))
    run_query(records.writeStream.option("checkpointLocation", run.checkpoint("router")).foreachBatch(route))
    if broker:
        return broker.read(spark)
    return spark.read.schema(ROUTED_RECORD).parquet(path).select("target_topic", *COORDINATES, "key", "value")
