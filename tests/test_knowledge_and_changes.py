"""Truck factors, reapplied changes and forecast errors on whole tables, against brute-force versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from commitlake.operators import files, ml
from commitlake.plans import commits


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_truck_factor(spark, data_dir):
    found = brute.dedup_commits(data_dir)
    touched = defaultdict(lambda: defaultdict(set))
    for i, repo, _, name, *_ in brute.flat_files(found):
        email = found[i]["commit_author"][1] if found[i]["commit_author"] else None
        if name is not None and email is not None:
            touched[(repo, name)][brute.email_key(email)].add(i)
    owned = defaultdict(Counter)
    for (repo, _), authors in touched.items():
        owned[repo][min(authors, key=lambda a: (-len(authors[a]), a))] += 1
    expected = {}
    for repo, authors in owned.items():
        ranked, held = sorted(authors, key=lambda a: (-authors[a], a)), 0
        for n, author in enumerate(ranked, 1):
            held += authors[author]
            if held * 2 > authors.total():
                break
        expected[repo] = (authors.total(), len(authors), n, ranked[:n])
    got = {r.repo: tuple(r)[1:] for r in commits.repo_truck_factor(spark, data_dir).collect()}
    assert got == expected


def test_truck_factor_needs_more_than_half(spark):
    # made-up repository: two authors own two files each
    who = "struct<email: string>"
    made = spark.createDataFrame([("1", ("B@x",)), ("2", ("a@x",)), ("3", None)], f"id string, commit_author {who}")
    flat = spark.createDataFrame([("1", "r", "p"), ("1", "r", "q"), ("1", "r", "q"), ("2", "r", "P"), ("2", "r", "q"), ("3", "r", "z")],
                                 "id string, repo string, filename string")
    assert [tuple(r) for r in files.truck_factor(flat, made).collect()] == [("r", 3, 2, 1, ["a@x"])]


def test_reapplied_commits(spark, data_dir):
    copies = {k: text for k, (text, _) in brute.history(data_dir).items()}
    copies |= {(r["topic"], r["partition"], r["offset"]): brute.text_of(r["value"]) for r in brute.rows(data_dir, "mirror_records")}
    first = {}
    for k in sorted(copies):
        author, _, changed, repo, i = brute.clean(copies[k])
        doc = brute.load_object(copies[k])
        if i is None or i in first:
            continue
        message = doc["commit"].get("message") if isinstance(doc.get("commit"), dict) else None
        known = author and None not in author and isinstance(message, str)
        first[i] = known and (author, message, frozenset((f[0], f[4], f[1], f[2]) for f in changed or () if f)), repo
    changes = defaultdict(list)
    for i, (change, _) in first.items():
        if change:
            changes[change].append(i)
    expected = {i: (first[i][1], min(ids), len(ids), len({first[o][1] for o in ids} - {None}))
                for ids in changes.values() if len(ids) > 1 for i in ids}
    got = {r.id: tuple(r)[1:] for r in commits.reapplied_commits(spark, data_dir).collect()}
    assert got == expected and got


def test_forecast_accuracy(spark, data_dir):
    now = max(r["timestamp"] for r in brute.rows(data_dir, "commit_records"))
    monday = lambda t: t.date() - dt.timedelta(t.weekday())
    weekly = Counter((c["repo"], monday(c["commit_author"][2].astimezone(dt.timezone.utc))) for c in brute.dedup_commits(data_dir).values()
                     if c["repo"] is not None and c["commit_author"] and c["commit_author"][2])
    cut = monday(now.astimezone(dt.timezone.utc)) - dt.timedelta(28)
    weeks = [cut + dt.timedelta(7 * k) for k in range(4)]
    rows = commits.repo_weekly_forecast_accuracy(spark, data_dir).collect()
    assert {(r.repo, r.week): (r.actual, r.naive) for r in rows} == {
        (repo, w): (weekly[repo, w], weekly[repo, cut - dt.timedelta(7)]) for repo, first in weekly if first < cut for w in weeks}
    assert len(rows) == len({(r.repo, r.week) for r in rows}) and all(r.abs_error == abs(r.forecast - r.actual) for r in rows)


def test_later_commits_change_no_forecast(spark):
    now = dt.datetime(2022, 3, 16, 5, tzinfo=dt.timezone.utc)
    schema = "id string, repo string, commit_author struct<name: string, email: string, date: timestamp>"
    # made-up history: two commits a week until the cut-off, then ten
    early = [(f"{d}-{k}", "r", ("n", "e", now - dt.timedelta(d))) for d in range(33, 85, 7) for k in (1, 2)]
    late = [(f"late{k}", "r", ("n", "e", dt.datetime(2022, 2, 14, k, tzinfo=dt.timezone.utc))) for k in range(10)]
    few, many = (sorted(map(tuple, ml.forecast_accuracy(spark.createDataFrame(rows, schema), now).collect())) for rows in (early, early + late))
    assert [r[3] for r in few] == [r[3] for r in many] == pytest.approx([2.0] * 4)
    assert [r[2] for r in many] == [10, 0, 0, 0] and many[0][1] == dt.date(2022, 2, 14)
    errors = ml.mean_forecast_errors(ml.forecast_accuracy(spark.createDataFrame(early + late, schema), now)).orderBy("week").first()
    assert (errors.repos, round(errors.forecast_error, 6), errors.naive_error) == (1, 8.0, 8.0)
