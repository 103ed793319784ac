"""Validation, quarantine and harvest reports on whole tables, against brute-force versions."""

import pytest

import brute
from helpers import plain
from commitlake.plans import commits, harvest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_validate(spark, data_dir):
    got = {(r.topic, r.partition, r.offset): (r.valid, list(r.problems))
           for r in commits.validate_raw_records(spark, data_dir).collect()}
    want = {k: (not p, p) for k, p in ((k, brute.problems(r["value"])) for k, r in brute.topic_records(data_dir).items())}
    assert got == want


def test_quarantine(spark, data_dir):
    got = {(r.topic, r.partition, r.offset): (r.raw_value, r.reason)
           for r in commits.quarantine_bad_records(spark, data_dir).collect()}
    assert got == brute.quarantine(data_dir)


def test_listing_status(spark, data_dir):
    got = {(r.org, r.base_url): plain(r)[2:] for r in harvest.harvest_listing_status(spark, data_dir).collect()}
    assert got == brute.listing_status(data_dir)


def test_commit_list_status(spark, data_dir):
    got = {(r.org, r.repo): plain(r)[2:] for r in harvest.repo_commit_list_status(spark, data_dir).collect()}
    assert got == brute.commit_list_status(data_dir)


def test_org_repositories(spark, data_dir):
    got = {(r.org, r.page, r.pos): r.name for r in harvest.org_repositories(spark, data_dir).collect()}
    assert got == {(o, p, i): n for o, _, p, i, n in brute.listed(data_dir)}


def test_rejects(spark, data_dir):
    got = {r.request_url: (r.org, r.kind, r.reason, r.status) for r in harvest.harvest_rejects(spark, data_dir).collect()}
    assert got == brute.rejects(data_dir)


def test_refetch_history(spark, data_dir):
    got = {r.request_url: plain(r)[1:] for r in harvest.api_refetch_history(spark, data_dir).collect()}
    assert got == brute.refetch_history(data_dir)


def test_harvest_topic_coverage(spark, data_dir):
    known = set(brute.dedup_commits(data_dir))
    per = {}
    for (org, _, _), (_, _, sha, _) in brute.harvest_first_commits(data_dir).items():
        a = per.setdefault(org, [0, set(), 0, 0, 0])
        a[0] += 1
        if sha is None:
            a[4] += 1
            continue
        a[1].add(sha)
        a[2 if sha in known else 3] += 1
    want = {o: (a[0], len(a[1]), a[2], a[3], a[4]) for o, a in per.items()}
    got = {r.org: tuple(r)[1:] for r in harvest.harvest_topic_coverage(spark, data_dir).collect()}
    assert got == want


def test_data_quality_daily(spark, data_dir):
    import datetime as dt

    counts, totals = {}, {}
    for (topic, _, _), r in brute.topic_records(data_dir).items():
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        codes = brute.problems(r["value"]) or ["ok"]
        totals[(topic, day)] = totals.get((topic, day), 0) + 1
        for c in codes:
            counts[(topic, day, c)] = counts.get((topic, day, c), 0) + 1
    got = {(r.topic, r.day, r.code): (r.records, r.share) for r in commits.data_quality_daily(spark, data_dir).collect()}
    assert got == {k: (v, v / totals[k[:2]]) for k, v in counts.items()}


def test_harvest_first_k(spark, data_dir):
    latest = brute.latest_landings(data_dir)
    want = {}
    for org, base, page, pos, name in brute.listed(data_dir):
        if name is None:
            continue
        lst = latest.get(f"{base}repos/{org}/{name}/commits")
        arr = brute.json_array(lst["body"]) if lst is not None and lst["status"] == 200 else None
        for rank, e in enumerate((arr or [])[:3]):
            url = e.get("url") if isinstance(e, dict) else None
            det = latest.get(url)
            landed = det is not None and det["status"] == 200
            doc = brute.load_object(det["body"]) if landed else None
            sha = brute.as_str(doc.get("sha")) if doc else None
            want[(org, page, pos, rank)] = (name, url, landed, sha, det["body"] if landed else None)
    got = {(r.org, r.page, r.pos, r.rank): (r.repo, r.commit_url, r.landed, r.sha, r.body)
           for r in harvest.harvest_first_k_commits(spark, data_dir).collect()}
    assert got == want


def test_next_harvest_requests(spark, data_dir):
    got = {r.request_url: (r.org, r.kind, r.reason, plain(r.landed_at)) for r in harvest.next_harvest_requests(spark, data_dir).collect()}
    assert got == brute.next_requests(data_dir) and {"refresh", "missing"} <= {r for _, _, r, _ in got.values()}
