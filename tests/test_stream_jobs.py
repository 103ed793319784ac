"""Streaming jobs' final results against brute-force versions, and ingest laws."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from helpers import plain
from commitlake.operators.archive import stored_ranges
from commitlake.operators.clean import clean_commits
from commitlake.plans import commits, ingest
from commitlake.schemas import COORDINATES
from commitlake.sources.topics import FolderTopics
from commitlake.streaming import jobs


def test_author_sessions(spark, sf01, scratch):
    got = {(r.author, plain(r.session_start)): (plain(r.session_end), r.commits, r.repos)
           for r in jobs.stream_author_sessions(spark, sf01, root=f"{scratch}/s").collect()}
    assert got == brute.sessions(sf01)


def test_partition_progress(spark, sf01, scratch):
    got = {(r.topic, r.partition): plain(r)[2:] for r in jobs.stream_partition_progress(spark, sf01, root=f"{scratch}/p").collect()}
    assert got == brute.partition_progress(sf01)


def test_progress_of_records_that_arrive_backwards(spark, sf01, scratch):
    records = pq.read_table(f"{sf01}/commit_records.parquet").sort_by([("offset", "descending")])
    topic, part = f"{scratch}/topic", len(records) // 3 + 1
    os.mkdir(topic)
    for k in range(3):
        pq.write_table(records[k * part:(k + 1) * part], f"{topic}/{k}.parquet")
        got = jobs.stream_partition_progress(spark, sf01, f"{scratch}/p", FolderTopics([topic]))
    assert {(r.topic, r.partition): plain(r)[2:] for r in got.collect()} == brute.partition_progress(sf01)


def test_new_repo_alerts(spark, sf01, scratch):
    root = f"{scratch}/a"
    got = [r.repo for r in jobs.stream_new_repo_alerts(spark, sf01, root=root).collect()]
    again = [r.repo for r in jobs.stream_new_repo_alerts(spark, sf01, root=root).collect()]
    want = {c[3] for c in (brute.clean(brute.text_of(r["value"])) for r in brute.topic_records(sf01).values())} - {None}
    assert sorted(got) == sorted(want) and sorted(again) == sorted(got)


def test_readback_equals_clean_to_milliseconds(spark, sf01, scratch):
    back = jobs.clean_topic_readback(spark, sf01, root=f"{scratch}/r")
    batch = clean_commits(spark.read.parquet(f"{sf01}/commit_records.parquet")).drop(*COORDINATES)
    trunc = batch.withColumn("commit_author", F.when(F.col("commit_author").isNotNull(), F.struct(
        "commit_author.name", "commit_author.email",
        F.timestamp_millis(F.floor(F.unix_micros("commit_author.date") / 1000)).alias("date"))))
    assert back.exceptAll(trunc).count() == 0 and trunc.exceptAll(back).count() == 0


def test_publish_continues_offsets(spark, sf01, scratch):
    out = ingest.publish_raw_commits(spark, sf01, topic_path=f"{scratch}/topic")
    heads = {(r.partition): r.head for r in spark.read.parquet(f"{sf01}/commit_records.parquet").where(
        F.col("topic") == jobs.RAW_TOPIC).groupBy("partition").agg(F.max("offset").alias("head")).collect()}
    per = {}
    for r in out.collect():
        assert r.key is None and r.timestampType == 0 and r.partition in heads
        per.setdefault(r.partition, []).append(r.offset)
    for p, offs in per.items():
        assert sorted(offs) == list(range(heads[p] + 1, heads[p] + 1 + len(offs)))
    bodies = sorted(b for (_, _, _, b) in brute.harvest_first_commits(sf01).values())
    assert sorted(bytes(r.value).decode("utf-8") for r in out.collect()) == bodies


def test_end_to_end(spark, sf01, scratch):
    rows = ingest.end_to_end_ingest(spark, sf01, root=f"{scratch}/e2e").collect()
    harvested = brute.harvest_first_commits(sf01)
    assert {(r.org, r.page, r.pos) for r in rows} == set(harvested)
    assert all(r.archived for r in rows)
    from commitlake.functions.columns import clean_json
    from commitlake.operators.clean import clean_text

    bodies = spark.createDataFrame([(o, p, i, v[3]) for (o, p, i), v in harvested.items()],
                                   "topic string, partition int, offset int, text string")
    expected = {(r.topic, r.partition, r.offset): r.v for r in clean_text(bodies).select(
        *COORDINATES, clean_json().alias("v")).collect()}
    assert {(r.org, r.page, r.pos): r.clean_value for r in rows} == expected


def test_identity_merge_real(spark, sf01):
    exp = brute.dedup_commits(sf01)
    got = {r.email: (r.person, r.component_size, list(r.names)) for r in commits.author_identity_merge(spark, sf01).collect()}
    names = {}
    for c in exp.values():
        ca = c["commit_author"]
        if ca is None or ca[1] is None:
            continue
        k = brute.email_key(ca[1])
        names.setdefault(k, set())
        n = ca[0].strip(" ") if ca[0] is not None else None
        if n and not n.endswith("[bot]"):
            names[k].add(n)
    assert set(got) == set(names)
    assert all(got[k][2] == sorted(v) for k, v in names.items())
    for k, (person, size, _) in got.items():
        members = [e for e, v in got.items() if v[0] == person]
        assert len(members) == size and person == min(members)
        for e in members:
            assert e == k or names[e] & names[k] or any(names[e] & names[m] for m in members if m != e)


def test_rename_chains_real(spark, sf01):
    got = {(r.repo, r.path): (r.final_path, r.hops) for r in commits.file_rename_chains(spark, sf01).collect()}
    edges = {}
    docs = brute.winning_docs(sf01)
    exp = brute.dedup_commits(sf01)
    for sha, c in exp.items():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[2] is None:
            continue
        for f in docs[sha].get("files") or []:
            if isinstance(f, dict) and f.get("status") == "renamed" and isinstance(f.get("filename"), str) \
                    and isinstance(f.get("previous_filename"), str):
                key = (c["repo"], f["previous_filename"])
                cand = (ca[2], sha, f["filename"])
                if key not in edges or cand > edges[key]:
                    edges[key] = cand
    nxt = {k: v[2] for k, v in edges.items()}

    def walk(repo, p):
        seen, cur, hops = {p}, p, 0
        while (repo, cur) in nxt:
            n = nxt[(repo, cur)]
            if n in seen:
                return None, hops
            seen.add(n)
            cur, hops = n, hops + 1
        return cur, hops

    assert got == {k: walk(*k) for k in nxt}


def test_watermarked_counts_hold_each_closed_hour_once(spark, sf01, scratch):
    got = [tuple(r) for r in jobs.stream_repo_counts_watermarked(spark, sf01, root=f"{scratch}/w").select(
        "repo", "window_start", "records", "additions", "deletions").collect()]
    hourly = jobs.stream_repo_hourly_counts(spark, sf01, root=f"{scratch}/h")
    newest = spark.read.parquet(f"{sf01}/commit_records.parquet").agg(F.max("timestamp")).first()[0]
    closed = hourly.where(F.col("window_start") + F.expr("INTERVAL 3 HOURS") <= F.lit(newest))
    want = [tuple(r) for r in closed.select("repo", "window_start", "records", "additions", "deletions").collect()]
    assert sorted(got) == sorted(want) and want


def test_streamed_archive_files_are_reported_as_written_without_reading_them(spark, sf01, scratch):
    report = jobs.stream_archive_rolling(spark, sf01, root=f"{scratch}/r")
    assert not any("/archive/" in file for file in report.inputFiles())
    written = stored_ranges(spark, f"{scratch}/r/archive")
    assert sorted(map(tuple, report.drop("batch_id").collect())) == sorted(
        map(tuple, written.select("topic", "partition", "file", "offset", "last_offset", "n").collect()))
    raw = spark.read.parquet(f"{sf01}/commit_records.parquet").where(F.col("topic") == jobs.RAW_TOPIC)
    assert report.agg(F.sum("n")).first()[0] == raw.select(*COORDINATES).distinct().count()
    assert report.agg(F.max("n")).first()[0] == 3
