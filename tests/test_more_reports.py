"""More reports, validation on whole tables, sketches within their error bounds, sampling."""

import math

import pytest

import brute
from helpers import plain
from commitlake.plans import commits


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def exp(data_dir):
    return brute.dedup_commits(data_dir)


def test_new_authors_monthly(spark, data_dir, exp):
    got = {(r.repo, r.month): (r.active_authors, r.new_authors, r.returning_authors)
           for r in commits.new_authors_per_month(spark, data_dir).collect()}
    assert got == brute.new_authors_monthly(exp)


def test_hour_of_week(spark, data_dir, exp):
    got = {(r.weekday, r.hour): (r.commits, r.authors, r.bot_commits)
           for r in commits.author_hour_of_week(spark, data_dir).collect()}
    assert got == brute.hour_of_week(exp)


def test_author_activity(spark, data_dir, exp):
    got = {r.author: plain(r)[1:] for r in commits.author_activity(spark, data_dir).collect()}
    assert got == brute.author_activity(exp)


def test_extension_churn(spark, data_dir, exp):
    got = {(r.month, r.ext): plain(r)[2:] for r in commits.extension_churn(spark, data_dir).collect()}
    assert got == brute.extension_churn(brute.flat_files(exp))


def test_status_mix(spark, data_dir, exp):
    got = {(r.repo, r.status): (r.files, r.commits, r.share) for r in commits.file_status_mix(spark, data_dir).collect()}
    want = brute.status_mix(brute.flat_files(exp))
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)


def test_late_commits(spark, data_dir):
    got = {(r.repo, r.month): (r.records, r.late_records, r.future_records, r.max_lag_hours)
           for r in commits.late_commits(spark, data_dir).collect()}
    want = brute.late(data_dir)
    assert got.keys() == want.keys()
    assert all(got[k][:3] == want[k][:3] and got[k][3] == pytest.approx(want[k][3]) for k in want)


def test_bot_share(spark, data_dir, exp):
    got = {(r.repo, r.month): (r.commits, r.bot_commits, r.bot_share) for r in commits.bot_commit_share(spark, data_dir).collect()}
    assert got == brute.bot_share(exp, brute.author_types(data_dir))


def test_message_terms(spark, data_dir, exp):
    got = {(r.repo, r.rank): (r.term, r.commits, r.occurrences) for r in commits.commit_message_terms(spark, data_dir).collect()}
    assert got == brute.message_terms(exp, brute.messages(data_dir))


def test_approx_within_bounds(spark, data_dir, exp):
    flat = brute.flat_files(exp)
    counts = {}
    for f in flat:
        if f[3] is not None:
            item = f"{f[1]}/{f[3]}"
            counts[item] = counts.get(item, 0) + 1
    n = sum(counts.values())
    top = commits.approx_top_files(spark, data_dir).collect()
    assert len(top) <= 100
    for r in top:
        assert abs(r.est_count - counts[r.item]) <= 0.001 * n
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    returned = {r.item for r in top}
    assert all(i in returned for i, c in counts.items() if c > hundredth + 0.002 * n)
    sizes = {}
    for c in exp.values():
        if c["repo"] is not None:
            sizes.setdefault(c["repo"], []).append(brute.size_of(c))
    for r in commits.approx_change_quantiles_per_repo(spark, data_dir).collect():
        s = sorted(sizes[r.repo])
        assert r.commits == len(s)
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            exact = max(1, math.ceil(p * len(s)))
            positions = [i + 1 for i, x in enumerate(s) if x == v]
            assert positions and min(abs(q - exact) for q in positions) <= max(1, 0.01 * len(s))
