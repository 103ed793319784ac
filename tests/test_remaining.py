"""Variant parsing, distinct-count sketches and the upsert winner on whole tables."""

import json

import pytest

import brute
from commitlake.operators import merge
from commitlake.operators.clean import clean_records
from commitlake.plans import commits
from commitlake.schemas import COORDINATES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _strict_json(text):
    """True when text is one JSON value with no key repeated within an object."""
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        json.loads(text, object_pairs_hook=no_dupes)
        return True
    except (ValueError, TypeError):
        return False


def _within(est, n, rel):
    return abs(est - n) <= max(1, rel * n)


def test_distinct_sketches(spark, data_dir):
    exp = brute.dedup_commits(data_dir)
    authors = {}
    for c in exp.values():
        ca = c["commit_author"]
        if c["repo"] is None or ca is None or ca[1] is None or ca[2] is None:
            continue
        authors.setdefault((c["repo"], brute.month_of(ca[2])), set()).add(brute.email_key(ca[1]))
    got = {(r.repo, r.month): r.approx_authors for r in commits.approx_distinct_authors_per_repo(spark, data_dir).collect()}
    assert got.keys() == authors.keys()
    assert all(_within(got[k], len(v), 0.2) for k, v in authors.items())
    assert sum(_within(got[k], len(v), 0.1) for k, v in authors.items()) >= 0.95 * len(authors)
    paths = {}
    for f in brute.flat_files(exp):
        if f[3] is not None and f[10] is not None:
            paths.setdefault(brute.utc_day(f[10]), set()).add(f"{f[1]}/{f[3]}")
    got = {r.day: r.approx_paths for r in commits.approx_daily_distinct_files(spark, data_dir).collect()}
    assert got.keys() == paths.keys()
    assert all(_within(got[k], len(v), 0.2) for k, v in paths.items())
    assert sum(_within(got[k], len(v), 0.1) for k, v in paths.items()) >= 0.95 * len(paths)


def test_upsert_winner(spark, data_dir, scratch):
    recs = spark.read.parquet(f"{data_dir}/commit_records.parquet")
    rows = merge.as_source_rows(clean_records(recs, keep=COORDINATES + ["timestamp"]).distinct())
    got = {r.id: (r.source_topic, r.source_partition, r.source_offset) for r in merge.merge(spark, f"{scratch}/t", rows).collect()}
    best = {}
    for (t, p, o), r in brute.topic_records(data_dir).items():
        sha = brute.clean(brute.text_of(r["value"]))[4]
        if sha is None:
            continue
        key = (r["timestamp"], t, p, o)
        if sha not in best or key > best[sha]:
            best[sha] = key
    assert got == {k: v[1:] for k, v in best.items()}
