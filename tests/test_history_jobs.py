"""Cleaning, history and reports checked against brute-force versions on whole tables."""

import pytest

import brute
from helpers import plain
from commitlake.plans import commits, harvest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected_commits(data_dir):
    return brute.dedup_commits(data_dir)


def test_clean_commits(spark, data_dir):
    got = {(r.topic, r.partition, r.offset): (plain(r.commit_author), plain(r.stats), plain(r.files), r.repo, r.id)
           for r in commits.clean_commits(spark, data_dir).collect()}
    exp = {k: brute.clean(brute.text_of(r["value"])) for k, r in brute.topic_records(data_dir).items()}
    assert got == exp


def test_replay_covers_every_coordinate(spark, data_dir):
    df = commits.replay_archive_to_clean(spark, data_dir)
    hist = brute.history(data_dir)
    got = {(r.topic, r.partition, r.offset): (plain(r.commit_author), plain(r.stats), plain(r.files), r.repo, r.id)
           for r in df.collect()}
    assert got == {k: brute.clean(t) for k, (t, _) in hist.items()}


def test_dedup_commits(spark, data_dir, expected_commits):
    got = {r.id: (r.repo, plain(r.commit_author), plain(r.stats), plain(r.files), r.copies,
                  plain(r.first_seen), plain(r.last_seen)) for r in commits.dedup_commits(spark, data_dir).collect()}
    exp = {i: (c["repo"], c["commit_author"], c["stats"], c["files"], c["copies"], c["first_seen"], c["last_seen"])
           for i, c in expected_commits.items()}
    assert got == exp


def test_commit_files_flat(spark, data_dir, expected_commits):
    got = {(r.id, r.pos): plain(r)[2:] for r in commits.commit_files_flat(spark, data_dir).collect()}
    exp = {(x[0], x[2]): x[2:] for x in brute.flat_files(expected_commits)}
    assert got == exp


def test_commits_per_repo_day(spark, data_dir, expected_commits):
    got = {(r.repo, r.day): (r.commits, r.additions, r.deletions, r.authors)
           for r in commits.commits_per_repo_day(spark, data_dir).collect()}
    assert got == brute.commits_per_repo_day(expected_commits)


def test_author_streaks(spark, data_dir, expected_commits):
    got = {r.author: (r.longest_streak, r.streak_start, r.streak_end, r.active_days, r.streaks)
           for r in commits.author_streaks(spark, data_dir).collect()}
    assert got == brute.author_streaks(expected_commits)


def test_commit_gaps(spark, data_dir, expected_commits):
    got = {r.repo: (r.gaps, r.median_gap_s, r.mean_gap_s, r.max_gap_s)
           for r in commits.commit_gap_per_repo(spark, data_dir).collect()}
    exp = brute.commit_gaps(expected_commits)
    assert got.keys() == exp.keys()
    for k, (n, med, mean, mx) in exp.items():
        g = got[k]
        assert g[0] == n and g[1] == pytest.approx(med) and g[2] == pytest.approx(mean) and g[3] == pytest.approx(mx)


def test_harvest_first_commits(spark, data_dir):
    got = {(r.org, r.page, r.pos): (r.repo, r.commit_url, r.sha, r.body)
           for r in harvest.harvest_first_commits(spark, data_dir).collect()}
    assert got == brute.harvest_first_commits(data_dir)
