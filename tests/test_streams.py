"""Streaming jobs: equal to batch, and restartable without loss or duplicates."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from commitlake.operators.clean import clean_commits, clean_values
from commitlake.schemas import COORDINATES
from commitlake.sources.topics import FolderTopics
from commitlake.streaming import jobs
from commitlake.streaming.jobs import StreamRun, start_archiver, start_cleaner


def _split_topic(data_dir, folder):
    """The raw records as a folder topic landed in two files; returns the two file paths."""
    t = pq.read_table(f"{data_dir}/commit_records.parquet")
    half = t.num_rows // 2
    first, second = f"{folder}/part-0.parquet", f"{folder}/part-1.parquet"
    return t.slice(0, half), t.slice(half), first, second


def test_cleaner_restart_equals_batch(spark, sf01, scratch):
    topic_dir = f"{scratch}/topic"
    os.makedirs(topic_dir)
    a, b, p0, p1 = _split_topic(sf01, topic_dir)
    pq.write_table(a, p0)
    run = StreamRun(f"{scratch}/run")
    def src():
        return FolderTopics([topic_dir]).read_stream(spark)

    start_cleaner(src(), run.sink("clean"), run.checkpoint("cleaner"))
    pq.write_table(b, p1)
    start_cleaner(src(), run.sink("clean"), run.checkpoint("cleaner"))
    start_cleaner(src(), run.sink("clean"), run.checkpoint("cleaner"))
    got = sorted(r[0] for r in spark.read.parquet(run.sink("clean")).select(F.decode("value", "UTF-8")).collect())
    batch = clean_values(clean_commits(spark.read.parquet(f"{sf01}/commit_records.parquet")))
    assert got == sorted(r[0] for r in batch.collect())


def test_fan_out_sinks_agree(spark, sf01, scratch):
    df = jobs.fan_out_clean_and_archive(spark, sf01, root=f"{scratch}/fan")
    rows = df.collect()
    clean_ids = sorted((r.id or "") for r in rows if r.sink == "clean")
    archive_ids = sorted((r.id or "") for r in rows if r.sink == "archive")
    assert clean_ids == archive_ids
    raw = spark.read.parquet(f"{sf01}/commit_records.parquet").where(F.col("topic") == jobs.RAW_TOPIC)
    assert len(clean_ids) == raw.select(*COORDINATES).distinct().count()


def test_dedup_stream_restart(spark, sf01, scratch):
    root = f"{scratch}/dedup"
    first = jobs.stream_dedup_commits(spark, sf01, root=root).count()
    again = jobs.stream_dedup_commits(spark, sf01, root=root).count()
    expected = clean_commits(spark.read.parquet(f"{sf01}/commit_records.parquet")).where(
        F.col("id").isNotNull()).select("id").distinct().count()
    assert first == again == expected


def test_hourly_counts_equal_batch(spark, sf01, scratch):
    got = {(r.repo, r.window_start): (r.records, r.additions, r.deletions)
           for r in jobs.stream_repo_hourly_counts(spark, sf01, root=f"{scratch}/h").collect()}
    from commitlake.functions.columns import utc_hour_start
    from commitlake.operators.clean import clean_records

    recs = spark.read.parquet(f"{sf01}/commit_records.parquet")
    c = clean_records(recs, keep=COORDINATES + ["timestamp"]).dropDuplicates(COORDINATES).where("repo is not null")
    exp = c.groupBy("repo", utc_hour_start("timestamp").alias("w")).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("stats.additions"), F.lit(0)), F.coalesce(F.sum("stats.deletions"), F.lit(0)))
    assert got == {(r[0], r[1]): (r[2], r[3], r[4]) for r in exp.collect()}


def test_quarantine_stream_equals_batch(spark, sf01, scratch):
    from commitlake.plans import commits

    got = {tuple(r) for r in jobs.stream_quarantine(spark, sf01, root=f"{scratch}/q").select(
        *COORDINATES, "raw_value", "reason").collect()}
    exp = {tuple(r) for r in commits.quarantine_bad_records(spark, sf01).collect()}
    assert got == exp


def test_archiver_keeps_text(spark, sf01, scratch):
    run = StreamRun(f"{scratch}/arch")
    src = FolderTopics([f"{sf01}/commit_records.parquet"]).read_stream(spark)
    start_archiver(src, run.sink("archive"), run.checkpoint("a"))
    start_archiver(FolderTopics([f"{sf01}/commit_records.parquet"]).read_stream(spark), run.sink("archive"),
                   run.checkpoint("a"))
    arch = spark.read.parquet(run.sink("archive"))
    raw = spark.read.parquet(f"{sf01}/commit_records.parquet").where(F.col("topic") == jobs.RAW_TOPIC)
    assert arch.count() == raw.select(*COORDINATES).distinct().count()
    # the undeclared commit message survives verbatim
    assert arch.where(F.col("value").contains('"message"')).count() > 0
