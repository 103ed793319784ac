"""Reports over the de-duplicated commits, checked against brute-force versions."""

import pytest

import brute
from helpers import plain
from commitlake.plans import commits, harvest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def exp(data_dir):
    return brute.dedup_commits(data_dir)


def test_top_authors(spark, data_dir, exp):
    got = {(r.repo, r.rank): (r.author, r.name, r.commits, r.additions)
           for r in commits.top_authors_per_repo(spark, data_dir).collect()}
    assert got == brute.top_authors(exp)


def test_repo_summary(spark, data_dir, exp):
    got = {r.repo: plain(r)[1:] for r in commits.repo_activity_summary(spark, data_dir).collect()}
    assert got == brute.repo_summary(exp)


def test_size_histogram(spark, data_dir, exp):
    got = {(r.repo, r.bucket): (r.commits, r.files) for r in commits.commit_size_histogram(spark, data_dir).collect()}
    assert got == brute.histogram(exp)


def test_weekly_authors(spark, data_dir, exp):
    got = {(r.repo, r.week): (r.commits, r.active_authors, r.new_authors)
           for r in commits.weekly_active_authors(spark, data_dir).collect()}
    assert got == brute.weekly_authors(exp)


def test_large_commits(spark, data_dir, exp):
    got = {(r.repo, r.rank): plain(r)[2:] for r in commits.large_commits(spark, data_dir).collect()}
    assert got == brute.large(exp)


def test_rolling_churn(spark, data_dir, exp):
    got = {(r.repo, r.day): (r.daily_churn, r.churn_30d, r.commits_30d)
           for r in commits.repo_churn_rolling_30d(spark, data_dir).collect()}
    assert got == brute.rolling(exp)


def test_hotspots(spark, data_dir, exp):
    got = {(r.repo, r.rank): plain(r)[2:] for r in commits.file_hotspots(spark, data_dir).collect()}
    assert got == brute.hotspots(brute.flat_files(exp), exp)


def test_co_changes(spark, data_dir, exp):
    got = {(r.repo, r.file_a, r.file_b): (r.together, r.support_a, r.support_b)
           for r in commits.co_changed_file_pairs(spark, data_dir, 2).collect()}
    assert got == brute.co_changes(brute.flat_files(exp), 2)


def test_ingestion_lag(spark, data_dir):
    got = {(r.topic, r.day): (r.records, r.p50, r.p90, r.p99) for r in commits.ingestion_lag_by_day(spark, data_dir).collect()}
    want = brute.ingestion_lag(data_dir)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][0] == v[0] and got[k][1:] == pytest.approx(v[1:])


def test_api_status(spark, data_dir):
    got = {(r.org, r.kind, r.status): plain(r)[3:] for r in harvest.api_status_summary(spark, data_dir).collect()}
    assert got == brute.api_status(data_dir)
