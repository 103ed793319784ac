"""File trees, the causes of bug fixes and activity spikes, against brute-force versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from commitlake.plans import commits
from commitlake.sources.topics import FolderTopics
from commitlake.streaming import jobs
from helpers import plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def changes(data_dir):
    """(repo, id, date, [(filename, status, old name, blob)]) of every dated commit of a repository."""
    docs = brute.winning_docs(data_dir)
    for i, c in brute.dedup_commits(data_dir).items():
        date = c["commit_author"] and c["commit_author"][2]
        if c["repo"] is not None and date:
            elements = docs[i]["files"] if c["files"] else []
            yield c["repo"], i, date, [tuple(brute.as_str(f.get(k)) for k in ("filename", "status", "previous_filename", "sha"))
                                       for f in elements if isinstance(f, dict)]


@pytest.mark.parametrize("as_of", [None, dt.datetime(2021, 11, 5, 7, tzinfo=dt.timezone.utc)])
def test_file_tree(spark, data_dir, as_of):
    events = defaultdict(list)
    for repo, i, date, files in changes(data_dir):
        for pos, (name, status, old, blob) in enumerate(files if as_of is None or date <= as_of else []):
            if name is not None:
                events[repo, name].append(((date, i, True, pos), status != "removed", blob))
            if status == "renamed" and old is not None:
                events[repo, old].append(((date, i, False, pos), False, None))
    expected = {}
    for path, found in events.items():
        (date, i, *_), present, blob = max(found, key=lambda e: e[0])
        if present:
            expected[path] = (blob, i, date)
    rows = commits.repo_file_tree(spark, data_dir, as_of).collect()
    assert {(r.repo, r.path): plain(r)[2:] for r in rows} == expected and len(rows) == len(expected) > 0


def test_fix_inducing_commits(spark, data_dir):
    touched, subjects = defaultdict(set), {i: m[1] for i, m in brute.messages(data_dir).items()}
    found = list(changes(data_dir))
    for repo, i, date, files in found:
        for name, *_ in files:
            touched[repo, name].add((date, i))
    expected = {}
    for repo, i, date, files in found:
        if not {"fix", "fixes", "fixed"} & set(re.split(r"[^\w]+|_", (subjects[i] or "").lower())):
            continue
        for path in {old if status == "renamed" and old is not None else name for name, status, old, _ in files} - {None}:
            before = [t for t in touched[repo, path] if t[0] < date]
            if before:
                expected[i, path] = (repo, max(before)[1], date, max(before)[0])
    rows = commits.fix_inducing_commits(spark, data_dir).collect()
    assert {(r.fix_id, r.path): plain(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def spikes(data_dir, days=28, least=3, factor=3):
    daily = Counter()
    for r in brute.topic_records(data_dir).values():
        repo = brute.clean(brute.text_of(r["value"]))[3]
        if repo is not None:
            daily[repo, brute.utc_day(r["timestamp"])] += 1
    usual = {k: sum(daily[k[0], k[1] - dt.timedelta(d)] for d in range(1, days + 1)) / days for k in list(daily)}
    return {k: (daily[k], usual[k]) for k in usual if daily[k] >= least and daily[k] > factor * usual[k]}


def test_activity_spikes(spark, data_dir, scratch):
    # the latest records come first, so later batches lift the usual level of days that already had an alert
    records = pq.read_table(f"{data_dir}/commit_records.parquet").sort_by([("timestamp", "descending")])
    topic, part = f"{scratch}/topic", len(records) // 3 + 1
    os.mkdir(topic)
    for k in range(3):
        pq.write_table(records[k * part:(k + 1) * part], f"{topic}/{k}.parquet")
        got = jobs.stream_activity_spikes(spark, data_dir, days=60, least=2, root=f"{scratch}/s", source=FolderTopics([topic]))
    want = spikes(data_dir, days=60, least=2)
    assert {(r.repo, r.day): (r.records, r.baseline) for r in got.collect()} == want != {}


def test_late_records_withdraw_an_alert(spark, scratch):
    day, topic = dt.datetime(2022, 5, 4, tzinfo=dt.timezone.utc), f"{scratch}/topic"
    value = b'{"sha": "a", "url": "https://forge.test/repos/o/r/commits/a"}'  # made-up commit
    record = "value binary, topic string, partition int, offset long, timestamp timestamp, key binary, timestampType int"
    # three records on one day; later two of the day before arrive, and a copy of one of them
    for offsets, when in (((1, 2, 3), day), ((4, 5, 5), day - dt.timedelta(1))):
        rows = [(value, "t", 0, o, when, None, 0) for o in offsets]
        spark.createDataFrame(rows, record).coalesce(1).write.mode("append").parquet(topic)
        got = jobs.stream_activity_spikes(spark, scratch, days=2, root=f"{scratch}/s", source=FolderTopics([topic])).collect()
        assert len(got) == (when == day)
    log = spark.read.parquet(f"{scratch}/s/alerts").orderBy("batch_id").select("repo", "day", "records", "standing").collect()
    assert [tuple(r) for r in log] == [("r", day.date(), 3, True), ("r", day.date(), None, False)]
